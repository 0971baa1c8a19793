WITH counted AS (
    SELECT tienda, count(*) FILTER (nivel = 'rojas') AS rojas,
           count(*) FILTER (nivel = 'ambar') AS ambar,
           count(DISTINCT ejecutivo) AS reps_flagged, tasa_conv, streak
    FROM {store_features} FULL JOIN {alerts} USING (tienda)
    GROUP BY ALL
)
SELECT tienda, rojas, ambar, reps_flagged,
       CASE WHEN rojas > 0 THEN 'red' WHEN ambar > 0 THEN 'amber' ELSE 'green' END AS status,
       rank() OVER (ORDER BY rojas DESC, ambar DESC) AS priority, tasa_conv, streak
FROM counted

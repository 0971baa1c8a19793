WITH candidate AS {alerts_custom_thresholds},
baseline AS (SELECT escenario, tipo, tienda, ejecutivo FROM {alerts}, threshold_sets),
gained AS (SELECT escenario, tipo, tienda, ejecutivo FROM candidate EXCEPT FROM baseline),
lost AS (FROM baseline EXCEPT SELECT escenario, tipo, tienda, ejecutivo FROM candidate)
SELECT escenario, tipo, coalesce(c.n, 0) AS alert_count, coalesce(c.stores, 0) AS store_count,
       coalesce(g.n, 0) AS gained, coalesce(l.n, 0) AS lost
FROM (SELECT escenario, unnest(split('A1 A2 A3 A4 A5 B1 B2 B3 B4 B5', ' ')) AS tipo
      FROM threshold_sets)
LEFT JOIN (
    SELECT escenario, tipo, count(*) AS n, count(DISTINCT tienda) AS stores FROM candidate
    GROUP BY ALL
) c USING (escenario, tipo)
LEFT JOIN (SELECT escenario, tipo, count(*) AS n FROM gained GROUP BY ALL) g USING (escenario, tipo)
LEFT JOIN (SELECT escenario, tipo, count(*) AS n FROM lost GROUP BY ALL) l USING (escenario, tipo)

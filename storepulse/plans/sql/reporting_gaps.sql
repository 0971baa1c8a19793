WITH reported AS (
    SELECT tienda, anio, month_number, count(*) AS n,
           count(DISTINCT (ventas, meta, crm, reus, tiempo_venta, efectividad)) AS versions
    FROM {dated_results}
    GROUP BY ALL
),
expected AS (
    SELECT tienda, anio,
           unnest(generate_series(min(month_number), max(month_number)))::INTEGER AS month_number
    FROM reported
    GROUP BY tienda, anio
)
SELECT tienda, anio, month_number, coalesce(n, 0) AS row_count,
       CASE WHEN n IS NULL THEN 'skipped' WHEN versions = 1 THEN 'repeated' ELSE 'conflicting' END
           AS problem
FROM expected LEFT JOIN reported USING (tienda, anio, month_number)
WHERE n IS DISTINCT FROM 1

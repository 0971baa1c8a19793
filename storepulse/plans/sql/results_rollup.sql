SELECT anio, month_number, count(DISTINCT tienda) FILTER (tienda <> '0') AS stores,
       sum(ventas) AS ventas, sum(meta) AS meta, sum(crm) AS crm, sum(reus) AS reus,
       sum(ventas * tiempo_venta) FILTER (is_timed) / sum(ventas) FILTER (is_timed) AS tiempo_venta
FROM (
    SELECT *, month_number(mes) AS month_number, ventas > 0 AND tiempo_venta > 0 AS is_timed
    FROM {clean_results}
)
GROUP BY ROLLUP (anio, month_number)
HAVING count(*) > 0

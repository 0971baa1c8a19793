WITH months AS (
    SELECT tienda, anio, month_number, sum(ventas) AS ventas, sum(crm) AS crm
    FROM {dated_results}
    GROUP BY ALL
)
SELECT y.tienda, y.anio, count(*) AS months, sum(y.ventas) AS ventas,
       sum(p.ventas) AS previous_ventas,
       sum(y.crm) AS crm, sum(p.crm) AS previous_crm,
       CASE WHEN previous_ventas > 0
           THEN (sum(y.ventas) - previous_ventas) / previous_ventas * 100 END
           AS growth_pct
FROM months y
JOIN months p ON p.tienda = y.tienda AND p.month_number = y.month_number AND p.anio = y.anio - 1
GROUP BY y.tienda, y.anio

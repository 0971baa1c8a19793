SELECT *, sum(ventas) OVER so_far AS ventas_ytd, sum(meta) OVER so_far AS meta_ytd,
       CASE WHEN meta_ytd > 0 THEN ventas_ytd / meta_ytd * 100 END AS attainment_pct
FROM (
    SELECT tienda, anio, month_number, sum(ventas) AS ventas, sum(meta) AS meta
    FROM {dated_results}
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY tienda, anio ORDER BY month_number)

WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY tienda ORDER BY month_number(mes) DESC, ventas DESC)
               AS age
    FROM {latest_year}
)
SELECT tienda, anio, count(*) AS row_count,
       coalesce(min(age) FILTER (ventas <> 0) - 1, count(*)) AS streak
FROM aged
GROUP BY tienda, anio

WITH months AS (
    SELECT tienda, anio, month_number, anio::HUGEINT * 12 + month_number AS month_index,
           bool_and(ventas = 0) AS is_dry
    FROM {dated_results}
    GROUP BY tienda, anio, month_number
),
marked AS (
    SELECT *, lead(anio) OVER history IS NULL AS is_last,
           (lag(is_dry) OVER history AND lag(month_index) OVER history = month_index - 1)
               IS NOT TRUE AS starts
    FROM months
    WINDOW history AS (PARTITION BY tienda ORDER BY month_index)
)
SELECT tienda, min(anio) AS start_year, arg_min(month_number, month_index) AS start_month,
       max(anio) AS end_year, arg_max(month_number, month_index) AS end_month,
       count(*) AS months, bool_or(is_last) AS is_ongoing
FROM (SELECT *, count_if(starts) OVER (PARTITION BY tienda
    ORDER BY month_index) AS spell FROM marked)
WHERE is_dry
GROUP BY tienda, spell

WITH entries AS (
    SELECT tienda, whole_year(anio) AS typed, month_number(mes) AS month,
           CASE WHEN typed < 100 THEN typed + 2000 WHEN typed >= 1000 THEN typed END AS year,
           (registrado::DATE - try(last_day(make_date(year, month, 1))))::INTEGER AS delay
    FROM store_results
    WHERE label(tienda) <> '0'
)
SELECT tienda, count(*) AS months, count(*) FILTER (delay > 10) AS late_months,
       avg(delay) AS mean_days, max(delay) AS max_days
FROM (SELECT tienda, min(delay) AS delay FROM entries WHERE delay > 0 GROUP BY tienda, year, month)
GROUP BY tienda

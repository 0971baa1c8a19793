WITH numbered AS (
    SELECT tienda, anio, month_number(mes) AS month_number, ventas,
           row_number() OVER (PARTITION BY tienda, anio ORDER BY month_number, ventas) AS seq
    FROM {clean_results}
    WHERE tienda <> '0'
),
replayed AS (
    SELECT *, seq - max(if(ventas = 0, 0, seq)) OVER series AS streak,
           lead(ventas) OVER series AS next_sales
    FROM numbered
    WINDOW series AS (PARTITION BY tienda, anio ORDER BY seq)
)
SELECT anio, month_number, CASE streak WHEN 0 THEN 'none' WHEN 1 THEN 'B4' ELSE 'A2' END AS outcome,
       count(*) AS row_count, count(next_sales) AS followed,
       count(*) FILTER (next_sales > 0) AS sold_next,
       sold_next / nullif(followed, 0) AS sold_next_share
FROM replayed
GROUP BY 1, 2, 3

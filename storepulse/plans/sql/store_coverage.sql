WITH years AS (SELECT tienda, max(anio) AS last_year FROM {clean_results} GROUP BY tienda)
SELECT tienda,
       count(*) FILTER (sheet = 'results') AS result_rows,
       count(*) FILTER (sheet = 'kpis') AS kpi_rows,
       count(*) FILTER (sheet = 'leads') AS lead_rows,
       count(*) FILTER (sheet = 'visits') AS visit_rows,
       count(*) FILTER (sheet = 'deals') AS deal_rows,
       tienda IN (SELECT tienda FROM {stage_pivot}) AS in_funnel,
       last_year, coalesce(last_year = (SELECT max(last_year) FROM years), false) AS is_monitored
FROM {store_mentions} LEFT JOIN years USING (tienda)
GROUP BY tienda, last_year

WITH sheets AS (
    SELECT 'store_results' AS dataset, * EXCLUDE (registrado) FROM store_results
    UNION ALL BY NAME SELECT 'rep_kpis' AS dataset, * EXCLUDE (registrado) FROM rep_kpis
    UNION ALL BY NAME SELECT 'crm_leads' AS dataset, * EXCLUDE (lead_id, creado) FROM crm_leads
    UNION ALL BY NAME
    SELECT 'field_visits' AS dataset, * EXCLUDE (visit_id, lead_id, visitado) FROM field_visits
    UNION ALL BY NAME
    SELECT 'closed_deals' AS dataset, * EXCLUDE (deal_id, lead_id, cerrado) FROM closed_deals
),
cells AS (
    SELECT *, true AS is_cell
    FROM sheets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
),
text_columns AS (
    SELECT table_name AS dataset, column_name,
           column_name IN (
               'anio', 'ventas', 'meta', 'crm', 'reus', 'tiempo_venta', 'academy', 'demos',
               'meta_demos', 'meta_reus', 'clientes_nuevos', 'meta_clientes', 'meta_ventas',
               'kpi', 'kpi2', 'hectareas', 'ventas_potenciales', 'roi_meses'
           ) AS is_numeric
    FROM information_schema.columns
    WHERE data_type = 'VARCHAR'
      AND table_name IN ('store_results', 'rep_kpis', 'crm_leads', 'field_visits', 'closed_deals')
)
SELECT dataset, column_name, count(is_cell) AS row_count,
       count(is_cell) - count(text(cell)) AS missing_count,
       count(DISTINCT text(cell)) AS distinct_count, max(length(text(cell)))::INTEGER AS max_length,
       if(is_numeric, count(text(cell)) - count(number(cell)), NULL) AS bad_count,
       if(is_numeric, min(number(cell)), NULL) AS min_number,
       if(is_numeric, max(number(cell)), NULL) AS max_number
FROM text_columns LEFT JOIN cells USING (dataset, column_name)
GROUP BY dataset, column_name, is_numeric

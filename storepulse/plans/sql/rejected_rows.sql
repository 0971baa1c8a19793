WITH leads AS (
    SELECT *, CASE WHEN aprobacion IS DISTINCT FROM 'AUTORIZADO' THEN 'not_approved'
                   WHEN NOT present(tienda) THEN 'no_store'
                   WHEN NOT present(estado) THEN 'no_stage'
                   WHEN estado NOT IN ('CRM', 'Demostracion', 'Ventas') THEN 'other_stage'
              END AS reason
    FROM crm_leads
)
SELECT 'store_results' AS dataset, 'bad_year' AS reason, tienda, anio AS cell
FROM (FROM store_results EXCEPT ALL FROM {valid_year})
UNION ALL
SELECT 'rep_kpis', 'bad_period', tienda, fecha FROM (FROM rep_kpis EXCEPT ALL FROM {valid_period})
UNION ALL
SELECT 'crm_leads', reason, tienda,
       CASE reason WHEN 'not_approved' THEN aprobacion WHEN 'no_store' THEN tienda ELSE estado END
FROM leads WHERE reason IS NOT NULL
UNION ALL
SELECT 'field_visits', if(present(tienda), 'store_not_in_funnel', 'no_store'), tienda, tienda
FROM field_visits ANTI JOIN {store_funnel} USING (tienda)

SELECT 'input' AS side, 'store_results' AS dataset, count(*) AS row_count, NULL::DOUBLE AS total
FROM store_results
UNION ALL SELECT 'input', 'rep_kpis', count(*), NULL FROM rep_kpis
UNION ALL SELECT 'input', 'crm_leads', count(*), NULL FROM crm_leads
UNION ALL SELECT 'input', 'field_visits', count(*), NULL FROM field_visits
UNION ALL SELECT 'input', 'closed_deals', count(*), NULL FROM closed_deals
UNION ALL SELECT 'output', 'resultados', count(*), coalesce(sum(ventas), 0) FROM {clean_results}
UNION ALL SELECT 'output', 'kpi_ejecutivos', count(*), coalesce(sum(kpi), 0) FROM {clean_kpi}
UNION ALL SELECT 'output', 'funnel', count(*), coalesce(sum(ventas_potenciales), 0)
          FROM {store_funnel}
UNION ALL SELECT 'output', 'rojas', count(*), coalesce(sum(valor), 0)
          FROM {alerts} WHERE nivel = 'rojas'
UNION ALL SELECT 'output', 'ambar', count(*), coalesce(sum(valor), 0)
          FROM {alerts} WHERE nivel = 'ambar'
UNION ALL SELECT 'output', 'mercado', count(*), coalesce(sum(valor), 0) FROM {market_profile}

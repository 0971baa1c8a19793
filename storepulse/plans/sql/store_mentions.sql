-- A part of other queries: one row per present store cell of the five sheets.
SELECT *
FROM (
    SELECT tienda, 'results' AS sheet FROM store_results
    UNION ALL SELECT tienda, 'kpis' FROM rep_kpis
    UNION ALL SELECT tienda, 'leads' FROM crm_leads
    UNION ALL SELECT tienda, 'visits' FROM field_visits
    UNION ALL SELECT tienda, 'deals' FROM closed_deals
)
WHERE present(tienda)

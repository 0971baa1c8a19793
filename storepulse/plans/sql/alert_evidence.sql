WITH reports AS (
    SELECT label(tienda) AS store, mes, ventas, crm,
           row_number() OVER (
               PARTITION BY store
               ORDER BY month_number(mes) DESC, measure(ventas) DESC, measure(crm) DESC,
                        mes DESC NULLS LAST, crm DESC NULLS LAST) AS age
    FROM store_results
    WHERE whole_year(anio) = (SELECT max(whole_year(anio)) FROM store_results)
), exhibits(tipos, store, rep, dataset, record, cell) AS (
    SELECT ['A2', 'B4'], store, NULL, 'store_results', mes, reports.ventas
    FROM reports JOIN {store_features} AS features ON store = features.tienda
    WHERE age <= streak
    UNION ALL
    SELECT ['A4'], store, NULL, 'store_results', mes, crm FROM reports WHERE age = 1
    UNION ALL
    SELECT ['A3', 'A5', 'B2'], label(tienda) AS store, label(ejecutivo) AS rep, 'rep_kpis',
           fecha, kpi
    FROM rep_kpis
    WHERE present(fecha) AND length(fecha) >= 7
    QUALIFY row_number() OVER (
        PARTITION BY store, rep ORDER BY fecha DESC, measure(kpi) DESC, kpi DESC NULLS LAST) <= 2
    UNION ALL
    SELECT ['A1', 'B3', 'B5'], tienda, NULL, 'crm_leads', lead_id::VARCHAR, estado
    FROM crm_leads
    WHERE aprobacion = 'AUTORIZADO' AND estado IN ('CRM', 'Demostracion', 'Ventas')
    UNION ALL
    SELECT ['B1'], tienda, NULL, 'field_visits', visit_id::VARCHAR, ventas_potenciales
    FROM field_visits
)
SELECT tipo, tienda, ejecutivo, dataset, record, cell,
       dataset <> 'crm_leads' AND number(cell) IS NULL AS zero_filled
FROM {alerts}
JOIN exhibits ON store = tienda AND rep IS NOT DISTINCT FROM ejecutivo
WHERE list_contains(tipos, tipo)

SELECT variable, clave, valor::DOUBLE AS valor,
       row_number() OVER (PARTITION BY variable ORDER BY valor DESC, clave)::INTEGER AS rango
FROM {value_counts}
QUALIFY rango <= 8 OR variable NOT IN ('interes_dron', 'cultivos', 'roi_meses', 'limitantes_compra')
UNION ALL
SELECT 'hectareas_promedio', tienda, round_even(avg(number(hectareas)), 0), NULL
FROM crm_leads
WHERE present(tienda) AND number(hectareas) IS NOT NULL
GROUP BY tienda

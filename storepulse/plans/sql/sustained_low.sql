SELECT ejecutivo, tienda, previous_kpi < 0.4 AND last_kpi < 0.4 AS is_low, mean_pct
FROM {rep_features}

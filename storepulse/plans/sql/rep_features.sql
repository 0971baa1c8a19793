SELECT ejecutivo, tienda, seq AS row_count, fecha AS last_fecha, previous_kpi, kpi AS last_kpi,
       caida, printf('%.1f', (previous_kpi + kpi) / 2 * 100)::DOUBLE AS mean_pct
FROM {kpi_history}
QUALIFY seq >= 2 AND seq = max(seq) OVER (PARTITION BY ejecutivo, tienda)

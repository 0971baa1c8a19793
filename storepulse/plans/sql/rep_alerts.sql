SELECT nivel, tipo, tienda, ejecutivo, valor, last_fecha, previous_kpi, last_kpi
FROM {alerts} JOIN {rep_features} USING (tienda, ejecutivo)

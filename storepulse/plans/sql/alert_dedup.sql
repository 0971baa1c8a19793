SELECT * FROM {alerts_custom_thresholds}
QUALIFY escenario = min(escenario) OVER (PARTITION BY tipo, tienda, ejecutivo)

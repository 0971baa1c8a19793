SELECT tienda, anio, row_count, streak, last_crm, crm, demo, venta, vp, tasa_conv, tasa_demo_venta
FROM {trailing_zero_streak}
JOIN {latest_value} USING (tienda, anio)
LEFT JOIN {conversion_rates} USING (tienda)

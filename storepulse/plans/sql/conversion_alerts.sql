SELECT nivel, tipo, tienda, valor, crm, demo, venta, vp, tasa_conv, tasa_demo_venta
FROM {alerts} JOIN {conversion_rates} USING (tienda)
WHERE tipo IN ('A1', 'B1', 'B3', 'B5')

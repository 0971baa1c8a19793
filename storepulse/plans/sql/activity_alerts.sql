SELECT nivel, tipo, tienda, valor, last_month
FROM {alerts} JOIN {latest_value} USING (tienda)
WHERE tipo IN ('A2', 'B4', 'A4')

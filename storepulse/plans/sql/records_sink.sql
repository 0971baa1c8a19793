SELECT deal_id, lead_id, text(tienda) AS tienda, text(uso_dron) AS uso_dron,
       text(segmento_venta) AS segmento_venta, text(financiamiento) AS financiamiento, cerrado
FROM closed_deals

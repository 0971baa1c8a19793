SELECT label(tienda) AS tienda, whole_year(anio) AS anio, label(mes) AS mes,
       measure(ventas) AS ventas, measure(meta) AS meta, measure(crm) AS crm,
       measure(reus) AS reus, measure(tiempo_venta) AS tiempo_venta, measure(bare) AS efectividad
FROM (SELECT *, bare_percent(efectividad) AS bare FROM {valid_year})

SELECT label(tienda) AS tienda, label(ejecutivo) AS ejecutivo, fecha, measure(academy) AS academy,
       measure(demos) AS demos, measure(meta_demos) AS meta_demos,
       measure(reus) AS reus, measure(meta_reus) AS meta_reus,
       measure(clientes_nuevos) AS clientes_nuevos, measure(meta_clientes) AS meta_clientes,
       measure(ventas) AS ventas, measure(meta_ventas) AS meta_ventas,
       measure(kpi) AS kpi, measure(kpi2) AS kpi2
FROM {valid_period}

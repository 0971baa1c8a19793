SELECT label(tienda) AS tienda, whole_year(anio) AS anio, count(*) AS row_count,
       count(*) - count(number(ventas)) AS ventas, count(*) - count(number(meta)) AS meta,
       count(*) - count(number(crm)) AS crm, count(*) - count(number(reus)) AS reus,
       count(*) - count(number(tiempo_venta)) AS tiempo_venta
FROM {valid_year}
GROUP BY 1, 2

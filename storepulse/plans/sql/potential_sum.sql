SELECT tienda, sum(measure(ventas_potenciales)) AS ventas_potenciales
FROM field_visits
WHERE present(tienda)
GROUP BY tienda

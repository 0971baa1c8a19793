SELECT tienda, crm, demostracion, ventas, coalesce(ventas_potenciales, 0) AS ventas_potenciales
FROM {stage_pivot} LEFT JOIN {potential_sum} USING (tienda)

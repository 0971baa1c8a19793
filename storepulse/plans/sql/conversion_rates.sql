SELECT tienda, crm, demostracion AS demo, ventas AS venta, ventas_potenciales AS vp,
       rate(ventas, crm) AS tasa_conv, rate(ventas, demostracion) AS tasa_demo_venta
FROM {store_funnel}

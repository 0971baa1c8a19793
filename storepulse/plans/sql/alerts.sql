-- All columns but the freely worded titulo and detalle.
WITH stores AS {store_features},
reps AS {rep_features},
fired (tipo, tienda, ejecutivo, kpi_variable, valor) AS (
    SELECT 'A1', tienda, NULL, 'tasa_conv_crm_venta', 0::DOUBLE
    FROM stores WHERE tasa_conv = 0 AND crm >= 5 AND demo > 0
    UNION ALL
    SELECT if(streak >= 2, 'A2', 'B4'), tienda, NULL, 'ventas_mensuales_consecutivas_cero', streak
    FROM stores WHERE streak >= 1
    UNION ALL
    SELECT 'A4', tienda, NULL, 'crm_mensual', 0 FROM stores WHERE last_crm = 0
    UNION ALL
    SELECT 'B1', tienda, NULL, 'ventas_potenciales_campo', vp
    FROM stores WHERE vp >= 12 AND tasa_conv < 13
    UNION ALL
    SELECT 'B3', tienda, NULL, 'tasa_conv_crm_venta', tasa_conv
    FROM stores WHERE tasa_conv >= 5 AND tasa_conv < 13
    UNION ALL
    SELECT 'B5', tienda, NULL, 'tasa_demo_venta', tasa_demo_venta
    FROM stores WHERE demo >= 10 AND tasa_demo_venta < 10
    UNION ALL
    SELECT if(caida >= 40, 'A5', 'B2'), tienda, ejecutivo, 'caida_kpi_mensual_pp', caida
    FROM reps WHERE caida >= 20
    UNION ALL
    SELECT 'A3', tienda, ejecutivo, 'kpi_ejecutivo_consecutivo_bajo', mean_pct
    FROM reps WHERE previous_kpi < 0.4 AND last_kpi < 0.4
)
SELECT if(tipo LIKE 'A%', 'rojas', 'ambar') AS nivel, * FROM fired

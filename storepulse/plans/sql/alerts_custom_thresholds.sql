WITH stores AS (SELECT * FROM {store_features}, threshold_sets),
reps AS (SELECT * FROM {rep_features}, threshold_sets),
fired (escenario, tipo, tienda, ejecutivo, kpi_variable, valor) AS (
    SELECT escenario, 'A1', tienda, NULL, 'tasa_conv_crm_venta', 0::DOUBLE
    FROM stores WHERE tasa_conv = 0 AND crm >= crm_minimo AND demo > 0
    UNION ALL
    SELECT escenario, if(streak >= meses_sin_venta_critico, 'A2', 'B4'), tienda, NULL,
           'ventas_mensuales_consecutivas_cero', streak
    FROM stores WHERE streak >= meses_sin_venta_critico OR streak >= meses_sin_venta_atencion
    UNION ALL
    SELECT escenario, 'A4', tienda, NULL, 'crm_mensual', 0 FROM stores WHERE last_crm = 0
    UNION ALL
    SELECT escenario, 'B1', tienda, NULL, 'ventas_potenciales_campo', coalesce(vp, 0)
    FROM stores WHERE coalesce(vp, 0) >= vp_alto AND coalesce(tasa_conv, 0) < conv_amarillo
    UNION ALL
    SELECT escenario, 'B3', tienda, NULL, 'tasa_conv_crm_venta', tasa_conv
    FROM stores WHERE tasa_conv >= conv_rojo AND tasa_conv < conv_amarillo
    UNION ALL
    SELECT escenario, 'B5', tienda, NULL, 'tasa_demo_venta', tasa_demo_venta
    FROM stores WHERE demo >= 10 AND tasa_demo_venta < 10
    UNION ALL
    SELECT escenario, if(caida >= caida_kpi_critica, 'A5', 'B2'), tienda, ejecutivo,
           'caida_kpi_mensual_pp', caida
    FROM reps WHERE caida >= caida_kpi_critica OR caida >= caida_kpi_atencion
    UNION ALL
    SELECT escenario, 'A3', tienda, ejecutivo, 'kpi_ejecutivo_consecutivo_bajo', mean_pct
    FROM reps WHERE previous_kpi < kpi_rojo AND last_kpi < kpi_rojo
)
SELECT escenario, if(tipo LIKE 'A%', 'rojas', 'ambar') AS nivel, * EXCLUDE (escenario) FROM fired

-- A part of other queries: one row per present cell of the eleven counted variables.
SELECT tienda, variable, clave
FROM (
    FROM crm_leads UNPIVOT (
        clave FOR variable
        IN (perfil_cliente, interes_dron, tipo_pago, procedencia_cliente, cultivos)
    )
    UNION ALL BY NAME
    FROM field_visits UNPIVOT (
        clave FOR variable IN (roi_meses, intencion_compra, limitantes_compra)
    )
    UNION ALL BY NAME
    FROM closed_deals UNPIVOT (clave FOR variable IN (uso_dron, segmento_venta, financiamiento))
)
WHERE present(clave)

WITH results AS (
    SELECT tienda,
           list(struct_pack(anio, mes, ventas, meta, crm, reus, tiempo_venta, efectividad)
                ORDER BY anio, month_number(mes), mes, ventas, meta, crm, reus, tiempo_venta,
                efectividad
           ) AS resultados
    FROM {clean_results}
    GROUP BY tienda
),
funnels AS (
    SELECT tienda, struct_pack(crm, demostracion, ventas, ventas_potenciales) AS funnel
    FROM {store_funnel}
),
raised AS (
    SELECT tienda,
           list(struct_pack(nivel, tipo, ejecutivo, valor) ORDER BY tipo, ejecutivo) AS alertas
    FROM {alerts}
    GROUP BY tienda
)
SELECT tienda, '2026-11-09' AS last_update, coalesce(resultados, []) AS resultados, funnel,
       coalesce(alertas, []) AS alertas
FROM results FULL JOIN funnels USING (tienda) FULL JOIN raised USING (tienda)

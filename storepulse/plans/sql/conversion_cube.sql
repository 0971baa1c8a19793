WITH labelled AS (
    SELECT label(procedencia_cliente) AS procedencia_cliente,
           label(perfil_cliente) AS perfil_cliente,
           label(interes_dron) AS interes_dron, estado
    FROM crm_leads
    WHERE aprobacion = 'AUTORIZADO' AND present(tienda) AND present(estado)
),
counted AS (
    SELECT procedencia_cliente, perfil_cliente, interes_dron, count(*) AS leads,
           count(*) FILTER (estado = 'CRM') AS crm,
           count(*) FILTER (estado = 'Demostracion') AS demo,
           count(*) FILTER (estado = 'Ventas') AS venta
    FROM labelled
    GROUP BY CUBE (procedencia_cliente, perfil_cliente, interes_dron)
)
SELECT *, rate(venta, crm) AS tasa_conv, rate(venta, demo) AS tasa_demo_venta
FROM counted WHERE leads > 0

WITH counted AS (
    SELECT variable, clave, date_trunc('month', creado)::DATE AS month_start, count(*) AS leads
    FROM crm_leads UNPIVOT (
        clave FOR variable IN (perfil_cliente, interes_dron, tipo_pago, procedencia_cliente)
    )
    WHERE creado IS NOT NULL AND present(clave)
    GROUP BY ALL
),
shares AS (
    SELECT *, leads / sum(leads) OVER (PARTITION BY variable, month_start) AS share FROM counted
)
SELECT *, (
    SELECT sum(if(earlier.clave = later.clave, earlier.share, 0))
    FROM shares earlier
    WHERE earlier.variable = later.variable
      AND earlier.month_start = later.month_start - INTERVAL 1 MONTH
) AS previous_share
FROM shares later

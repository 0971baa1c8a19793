WITH origins AS (
    SELECT lead_id, creado, label(procedencia_cliente) AS channel
    FROM crm_leads
    WHERE creado IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY creado, channel) = 1
)
SELECT date_trunc('month', creado)::DATE AS cohort, channel, count(DISTINCT lead_id) AS leads,
       count(DISTINCT lead_id) FILTER (cerrado::DATE - creado::DATE BETWEEN 0 AND 30) AS closed_30,
       count(DISTINCT lead_id) FILTER (cerrado::DATE - creado::DATE BETWEEN 0 AND 60) AS closed_60,
       count(DISTINCT lead_id) FILTER (cerrado::DATE - creado::DATE BETWEEN 0 AND 90) AS closed_90
FROM origins LEFT JOIN closed_deals USING (lead_id)
GROUP BY 1, 2

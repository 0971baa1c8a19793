WITH latest AS (
    SELECT * FROM field_visits
    WHERE lead_id IS NOT NULL
    QUALIFY visitado = max(visitado) OVER (PARTITION BY lead_id)
)
SELECT lead_id, min(text(tienda)) AS tienda, visitado::DATE AS last_visit_on,
       (DATE '2026-11-09' - visitado::DATE)::INTEGER AS days_waiting
FROM latest ANTI JOIN closed_deals USING (lead_id)
GROUP BY lead_id, visitado
HAVING bool_or(intencion_compra = 'Sí')

SELECT lead_id, created_on, coalesce(v.n, 0) AS visits, v.day AS first_visit_on,
       coalesce(d.n, 0) AS deals, d.day AS first_deal_on,
       (d.day - created_on)::INTEGER AS days_to_close
FROM (SELECT lead_id, min(creado)::DATE AS created_on FROM crm_leads GROUP BY 1)
LEFT JOIN (
    SELECT lead_id, count(DISTINCT visit_id) AS n, min(visitado)::DATE AS day
    FROM field_visits GROUP BY 1
) v USING (lead_id)
LEFT JOIN (
    SELECT lead_id, count(DISTINCT deal_id) AS n, min(cerrado)::DATE AS day
    FROM closed_deals GROUP BY 1
) d USING (lead_id)

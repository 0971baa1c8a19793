SELECT *, greatest(reported, won_leads, deals) - least(reported, won_leads, deals) AS gap
FROM (
    SELECT tienda, coalesce(r.n, 0) AS reported, coalesce(w.n, 0) AS won_leads,
           coalesce(d.n, 0) AS deals
    FROM (SELECT tienda, sum(ventas) AS n FROM {clean_results} GROUP BY 1) r
    FULL JOIN (
        SELECT label(tienda) AS tienda, count(*) AS n
        FROM {approved_leads} WHERE estado = 'Ventas' GROUP BY 1
    ) w USING (tienda)
    FULL JOIN (SELECT label(tienda) AS tienda, count(*) AS n
               FROM closed_deals GROUP BY 1) d USING (tienda)
)

SELECT ejecutivo, tienda, activity,
       count(*) FILTER (aim > 0) AS periods,
       count(*) FILTER (aim > 0 AND made >= aim) AS periods_met,
       sum(if(aim > 0, made, 0)) AS done, sum(if(aim > 0, aim, 0)) AS goal,
       CASE WHEN periods > 0 THEN done / goal * 100 END AS attainment_pct
FROM (
    SELECT ejecutivo, tienda,
           unnest(['demos', 'reus', 'clientes_nuevos', 'ventas']) AS activity,
           unnest([demos, reus, clientes_nuevos, ventas]) AS made,
           unnest([meta_demos, meta_reus, meta_clientes, meta_ventas]) AS aim
    FROM {clean_kpi}
    WHERE ejecutivo <> '0'
)
GROUP BY ejecutivo, tienda, activity

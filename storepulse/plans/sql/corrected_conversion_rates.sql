WITH spellings AS (
    SELECT tienda AS spelling,
           first_value(tienda) OVER (PARTITION BY folded(tienda) ORDER BY count(*) DESC, tienda)
               AS most_used
    FROM {store_mentions}
    WHERE sheet IN ('results', 'leads', 'visits')
    GROUP BY tienda
), merged AS (
    SELECT most_used AS tienda, sum(crm)::BIGINT AS crm,
           sum(demostracion)::BIGINT AS demo, sum(ventas)::BIGINT AS venta,
           coalesce(sum(ventas_potenciales), 0) AS vp
    FROM {stage_pivot}
    FULL JOIN {potential_sum} USING (tienda)
    LEFT JOIN {store_name_matches} USING (tienda)
    JOIN spellings ON spelling = coalesce(suggestion, tienda)
    GROUP BY 1
)
SELECT *, rate(venta, crm) AS tasa_conv, rate(venta, demo) AS tasa_demo_venta
FROM merged
WHERE crm IS NOT NULL

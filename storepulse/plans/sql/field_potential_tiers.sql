SELECT tienda, count(*) AS visits, count(number(ventas_potenciales)) AS estimates,
       sum(measure(ventas_potenciales)) AS vp,
       CASE WHEN vp >= 12 THEN 'alto' WHEN vp >= 6 THEN 'medio' ELSE 'bajo' END AS tier,
       tienda IN (SELECT tienda FROM {stage_pivot}) AS in_funnel
FROM field_visits
WHERE present(tienda)
GROUP BY tienda

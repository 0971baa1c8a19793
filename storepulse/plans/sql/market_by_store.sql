SELECT tienda, variable, clave, valor,
       row_number() OVER (PARTITION BY tienda, variable ORDER BY valor DESC, clave)::INTEGER
           AS rango,
       valor / sum(valor) OVER (PARTITION BY tienda, variable) AS share,
       sum(valor) OVER (PARTITION BY variable, clave) / sum(valor) OVER (PARTITION BY variable)
           AS network_share
FROM (SELECT *, count(*) AS valor FROM {market_answers} WHERE present(tienda) GROUP BY ALL)
QUALIFY rango <= 8 OR variable NOT IN ('interes_dron', 'cultivos', 'roi_meses', 'limitantes_compra')

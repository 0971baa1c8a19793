SELECT variable, clave, count(*) AS valor FROM {market_answers} GROUP BY ALL

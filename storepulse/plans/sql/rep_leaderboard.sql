WITH entries AS (
    SELECT * FROM {clean_kpi}
    WHERE ejecutivo <> '0'
    QUALIFY row_number() OVER (PARTITION BY fecha, ejecutivo, tienda
        ORDER BY kpi DESC, ventas DESC) = 1
)
SELECT fecha,
       row_number() OVER (PARTITION BY fecha
           ORDER BY kpi DESC, ventas DESC, ejecutivo, tienda)::INTEGER
           AS place,
       ejecutivo, tienda, kpi, ventas
FROM entries
QUALIFY place <= 10

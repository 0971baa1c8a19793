WITH numbered AS (
    SELECT ejecutivo, tienda, fecha, kpi,
           row_number() OVER (PARTITION BY ejecutivo, tienda ORDER BY fecha, kpi) AS seq
    FROM {clean_kpi}
    WHERE ejecutivo <> '0'
)
SELECT ejecutivo, tienda, seq, fecha, kpi,
       lag(kpi) OVER series AS previous_kpi,
       lag(kpi) OVER series * 100 - kpi * 100 AS caida,
       seq - max(if(kpi < 0.4, 0, seq)) OVER series AS low_run
FROM numbered
WINDOW series AS (PARTITION BY ejecutivo, tienda ORDER BY seq)

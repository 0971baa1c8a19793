SELECT *, row_number() OVER (PARTITION BY variable ORDER BY valor DESC, clave)::INTEGER AS rango
FROM {value_counts}
QUALIFY rango <= 3

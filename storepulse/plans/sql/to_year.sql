SELECT anio, count(*) AS row_count, whole_year(anio) AS value FROM store_results GROUP BY anio

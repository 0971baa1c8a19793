SELECT * FROM store_results WHERE whole_year(anio) IS NOT NULL

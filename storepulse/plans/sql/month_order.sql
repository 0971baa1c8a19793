SELECT mes, count(*) AS row_count, month_number(mes) AS month_number FROM store_results GROUP BY mes

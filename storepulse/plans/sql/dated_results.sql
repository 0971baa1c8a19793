-- A part of other queries: the cleaned results of named stores and known months.
SELECT *, month_number(mes) AS month_number
FROM {clean_results}
WHERE tienda <> '0' AND month_number(mes) <= 12

SELECT efectividad, count(*) AS row_count, measure(bare) AS value
FROM (SELECT efectividad, bare_percent(efectividad) AS bare FROM store_results)
GROUP BY efectividad, bare

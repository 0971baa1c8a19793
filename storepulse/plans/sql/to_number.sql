SELECT kpi, count(*) AS row_count, measure(kpi) AS value FROM rep_kpis GROUP BY kpi

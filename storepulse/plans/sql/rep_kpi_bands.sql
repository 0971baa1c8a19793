SELECT tienda, count(*) AS reps, count(*) FILTER (kpi < 0.4) AS red,
       count(*) FILTER (kpi >= 0.4 AND kpi < 0.7) AS amber, count(*) FILTER (kpi >= 0.7) AS green,
       median(kpi) AS median_kpi
FROM (SELECT * FROM {kpi_history} QUALIFY seq = max(seq) OVER (PARTITION BY ejecutivo, tienda))
GROUP BY tienda

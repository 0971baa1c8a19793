SELECT * FROM rep_kpis WHERE present(fecha) AND length(fecha) >= 7

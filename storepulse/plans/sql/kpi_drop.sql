SELECT ejecutivo, tienda, last_fecha, previous_kpi, last_kpi, caida FROM {rep_features}

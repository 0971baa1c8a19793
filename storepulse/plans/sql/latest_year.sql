SELECT * FROM {clean_results} QUALIFY anio = max(anio) OVER ()

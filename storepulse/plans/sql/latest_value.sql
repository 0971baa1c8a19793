SELECT tienda, anio, month_number(mes) AS last_month, crm AS last_crm
FROM {latest_year}
QUALIFY row_number() OVER (PARTITION BY tienda ORDER BY last_month DESC, ventas DESC, crm DESC) = 1

SELECT tienda,
       count(*) FILTER (estado = 'CRM') AS crm,
       count(*) FILTER (estado = 'Demostracion') AS demostracion,
       count(*) FILTER (estado = 'Ventas') AS ventas
FROM {approved_leads}
WHERE present(tienda) AND present(estado)
GROUP BY tienda

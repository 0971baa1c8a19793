SELECT lead_id, text(tienda) AS tienda, text(aprobacion) AS aprobacion, text(estado) AS estado,
       text(perfil_cliente) AS perfil_cliente, text(interes_dron) AS interes_dron,
       text(tipo_pago) AS tipo_pago, text(procedencia_cliente) AS procedencia_cliente,
       text(cultivos) AS cultivos, number(hectareas) AS hectareas,
       if(number(hectareas) IS NULL, text(hectareas), NULL) AS bad_hectareas,
       date_trunc('month', creado)::DATE AS created_month
FROM crm_leads

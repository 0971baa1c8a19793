SELECT visit_id, lead_id, text(tienda) AS tienda, number(ventas_potenciales) AS ventas_potenciales,
       number(roi_meses) AS roi_meses, text(intencion_compra) AS intencion_compra,
       text(limitantes_compra) AS limitantes_compra, visitado
FROM field_visits

SELECT lead_id, tienda, estado, creado FROM crm_leads WHERE aprobacion = 'AUTORIZADO'

-- All columns but the freely worded titulo and detalle.
SELECT nivel,
       row_number() OVER (
           PARTITION BY nivel
           ORDER BY a.ejecutivo NULLS FIRST, a.tienda, instr('A1 A2 B4 A4 B1 B3 B5 A5 B2 A3', tipo)
       ) AS seq,
       tipo, a.tienda, a.ejecutivo,
       CASE WHEN tipo = 'A1' THEN printf('%d|%d', crm, demo)
            WHEN tipo IN ('A2', 'B4') THEN streak::VARCHAR
            WHEN tipo = 'A4' THEN ''
            WHEN tipo = 'B1' THEN printf('%d|%.1f', trunc(vp)::BIGINT, tasa_conv)
            WHEN tipo = 'B3' THEN printf('%.1f', tasa_conv)
            WHEN tipo = 'B5' THEN printf('%d|%.1f', demo, tasa_demo_venta)
            WHEN tipo = 'A3'
                THEN round_even((previous_kpi + last_kpi) / 2 * 100, 0)::BIGINT::VARCHAR
            ELSE concat_ws('|', round_even(previous_kpi * 100, 0)::BIGINT,
                           round_even(last_kpi * 100, 0)::BIGINT, round_even(caida, 0)::BIGINT)
       END AS figures
FROM {alerts} a
LEFT JOIN {store_features} s ON s.tienda = a.tienda
LEFT JOIN {rep_features} r ON r.tienda = a.tienda AND r.ejecutivo = a.ejecutivo

WITH erased AS (SELECT coalesce(list(id_cliente), []) AS ids FROM deciding_movements WHERE operacion = 'baja'),
tables(table_name, deletes, has_clients) AS (
    VALUES ('clientes', true, true), ('consumos_diarios', true, true), ('correcciones_consumo', true, true),
           ('movimientos_clientes', true, true),
           ('facturas_mes_ant', false, true), ('facturas_mes_actual', false, true),
           ('ficheros_consumo', false, false), ('mensajes_factura', false, false)
),
all_rows(table_name, id_cliente, text) AS (
    SELECT 'clientes', id_cliente, NULL::VARCHAR FROM clientes
    UNION ALL SELECT 'consumos_diarios', id_cliente, NULL FROM consumos_diarios
    UNION ALL SELECT 'correcciones_consumo', id_cliente, NULL FROM correcciones_consumo
    UNION ALL SELECT 'movimientos_clientes', id_cliente, NULL FROM movimientos_clientes
    UNION ALL SELECT 'facturas_mes_ant', id_cliente, NULL FROM facturas_mes_ant
    UNION ALL SELECT 'facturas_mes_actual', id_cliente, NULL FROM facturas_mes_actual
    UNION ALL SELECT 'ficheros_consumo', NULL, linea FROM ficheros_consumo
    UNION ALL SELECT 'mensajes_factura', NULL, cuerpo FROM mensajes_factura
),
flagged AS (
    SELECT table_name, id_cliente, list_has_any(
        ids, list_append([try_cast(run AS BIGINT) FOR run IN regexp_extract_all(text, '[0-9]+')], id_cliente)
    ) AS affected
    FROM all_rows, erased
)
SELECT table_name, count(affected) AS n_before, count(*) FILTER (affected AND deletes) AS n_deleted,
       count(*) FILTER (affected AND NOT deletes) AS n_blanked, n_before - n_deleted AS n_after,
       if(has_clients, count(DISTINCT id_cliente) FILTER (NOT affected), NULL) AS n_clients_after
FROM tables LEFT JOIN flagged USING (table_name)
GROUP BY table_name, has_clients

SELECT 'clientes' AS table_name, count(*) AS n_rows,
       count(*) FILTER (
           nombre IS NULL OR edad IS NULL OR sexo IS NULL OR provincia IS NULL OR pais IS NULL
       ) AS n_incomplete,
       count(DISTINCT id_cliente) AS n_clients, NULL::DECIMAL(27, 2) AS total_importe, NULL::BIGINT AS total_mb,
       NULL::DATE AS first_date, NULL::DATE AS last_date
FROM clients
UNION ALL
SELECT 'ofertas', count(*), count(*) FILTER (descripcion IS NULL OR importe IS NULL), NULL,
       sum(importe)::DECIMAL(27, 2), NULL, NULL, NULL
FROM offers
UNION ALL
SELECT name, count(source_month),
       count(source_month) FILTER (id_cliente IS NULL OR id_oferta IS NULL OR importe IS NULL OR dy IS NULL),
       count(DISTINCT id_cliente), sum(importe)::DECIMAL(27, 2), NULL, min(dy), max(dy)
FROM (VALUES ('facturas_mes_ant', 'previous'), ('facturas_mes_actual', 'current')) months(name, label)
LEFT JOIN invoices ON source_month = label
GROUP BY name
UNION ALL
SELECT 'consumos_diarios', count(*),
       count(*) FILTER (
           id_cliente IS NULL OR mb IS NULL OR sms IS NULL OR mobile IS NULL OR landline IS NULL OR dy IS NULL
       ),
       count(DISTINCT id_cliente), NULL, sum(mb)::BIGINT, min(dy), max(dy)
FROM records

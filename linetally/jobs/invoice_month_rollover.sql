SELECT table_name, if(dy IS NULL, 'unknown', left(fecha, 7)) AS billing_month, count(*) AS n_rows,
       count(DISTINCT id_cliente) AS n_clients, coalesce(sum(importe), 0)::DECIMAL(27, 2) AS total_importe
FROM (SELECT 'history' AS table_name, * FROM invoices UNION ALL SELECT 'previous', * FROM cur)
GROUP BY ALL

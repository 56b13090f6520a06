SELECT grupo_edad, count(DISTINCT clients.id_cliente) AS n_clients, count(DISTINCT records.id_cliente) AS n_with_usage,
       (coalesce(sum(mb), 0) / n_clients)::VARCHAR::DECIMAL(17, 2) AS mb_per_client,
       (coalesce(sum(sms), 0) / n_clients)::VARCHAR::DECIMAL(17, 2) AS sms_per_client,
       (coalesce(sum(mobile), 0) / n_clients)::VARCHAR::DECIMAL(17, 2) AS mobile_per_client,
       (coalesce(sum(landline), 0) / n_clients)::VARCHAR::DECIMAL(17, 2) AS landline_per_client
FROM clients LEFT JOIN records ON records.id_cliente = clients.id_cliente
WHERE clients.id_cliente IN (SELECT id_cliente FROM invoices)
GROUP BY grupo_edad

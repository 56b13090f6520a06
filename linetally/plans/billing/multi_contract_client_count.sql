SELECT count(*) AS n_clients, count(clients.id_cliente) AS n_registered
FROM billed LEFT JOIN clients ON clients.id_cliente = billed.id_cliente
WHERE billed.id_cliente IS NOT NULL AND n_previous > 1

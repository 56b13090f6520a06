-- The clients that the models of cancellation score, with their labels.
SELECT id_cliente, id_cliente % 5 = 0 AS held_out,
       EXISTS (FROM movimientos_clientes m WHERE m.id_cliente = clients.id_cliente AND operacion = 'baja') AS cancelled
FROM clients SEMI JOIN cur USING (id_cliente)

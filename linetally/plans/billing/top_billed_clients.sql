SELECT row_number() OVER (ORDER BY amount_previous + amount_current DESC, id_cliente)::INT AS place,
       id_cliente, nombre, n_previous + n_current AS n_invoices,
       (amount_previous + amount_current)::DECIMAL(27, 2) AS total_importe
FROM billed LEFT JOIN clients USING (id_cliente)
WHERE id_cliente IS NOT NULL
QUALIFY place <= 100

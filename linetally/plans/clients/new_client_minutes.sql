SELECT id_cliente, nombre AS nombre_cliente_nuevo, amount::DECIMAL(27, 2) AS importe_total_mes_actual, edad,
       (sum(mobile) + sum(landline))::BIGINT AS total_minutos
FROM clients
JOIN (SELECT id_cliente, sum(importe) AS amount FROM cur GROUP BY id_cliente) USING (id_cliente)
JOIN records USING (id_cliente)
ANTI JOIN prev USING (id_cliente)
GROUP BY ALL
ORDER BY total_minutos NULLS FIRST

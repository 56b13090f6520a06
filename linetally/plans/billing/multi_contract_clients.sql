SELECT id_cliente, nombre, count(*) AS num_contratos
FROM prev JOIN clients USING (id_cliente)
GROUP BY ALL HAVING count(*) > 1

SELECT id_cliente, nombre, edad, count(*) AS dias_sin_sms
FROM clients JOIN billed USING (id_cliente) JOIN records USING (id_cliente)
WHERE n_previous > 0 AND n_current > 0 AND sms = 0
GROUP BY ALL
ORDER BY id_cliente

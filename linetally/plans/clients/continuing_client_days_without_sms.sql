SELECT id_cliente, nombre, edad, count(dy) AS dias_sin_sms
FROM clients JOIN billed USING (id_cliente) LEFT JOIN silent_days USING (id_cliente)
WHERE n_previous > 0 AND n_current > 0
GROUP BY ALL
ORDER BY id_cliente

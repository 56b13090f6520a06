SELECT id_cliente, nombre, edad, grupo_edad, sum(mb)::BIGINT AS datos_moviles_total_15, max(sms) AS max_sms_enviados_15
FROM dated JOIN clients USING (id_cliente)
WHERE day(dy) <= 15
GROUP BY id_cliente, nombre, edad, grupo_edad
QUALIFY sum(mb) = max(sum(mb)) OVER (PARTITION BY grupo_edad)
ORDER BY grupo_edad

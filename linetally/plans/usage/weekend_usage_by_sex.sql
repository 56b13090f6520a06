SELECT sexo, sum(mb)::BIGINT AS total_datos_moviles_finde, sum(mobile)::BIGINT AS total_mins_movil_finde
FROM dated JOIN clients USING (id_cliente)
WHERE isodow(dy) >= 5
GROUP BY sexo

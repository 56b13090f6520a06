SELECT grupo_edad, row_number() OVER (PARTITION BY grupo_edad ORDER BY sum(mb) DESC, id_cliente)::INT AS place,
       id_cliente, nombre, sum(mb)::BIGINT AS total_mb,
       sum(mb) / nullif(sum(sum(mb)) OVER (PARTITION BY grupo_edad), 0) AS band_share
FROM dated JOIN clients USING (id_cliente)
WHERE mb IS NOT NULL
GROUP BY grupo_edad, id_cliente, nombre
QUALIFY place <= 3

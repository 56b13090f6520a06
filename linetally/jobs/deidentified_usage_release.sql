WITH RECURSIVE steps AS (
    SELECT id_cliente, 0 AS coarsening, pais, provincia, sexo, edad, grupo_edad,
           count(*) OVER (PARTITION BY pais, provincia, sexo, edad) AS group_size
    FROM clients
    UNION ALL
    SELECT *, count(*) OVER (PARTITION BY pais, provincia, sexo, grupo_edad)
    FROM (
        SELECT id_cliente, coarsening + 1, if(coarsening < 3, pais, NULL) AS pais,
               if(coarsening < 1, provincia, NULL) AS provincia, if(coarsening < 2, sexo, NULL) AS sexo,
               NULL AS edad, grupo_edad
        FROM steps WHERE group_size < 10 AND coarsening < 4
    )
)
SELECT coarsening, pais, provincia, sexo, edad, grupo_edad, group_size,
       coalesce(sum(mb), 0)::BIGINT AS total_mb, coalesce(sum(sms), 0)::BIGINT AS total_sms,
       coalesce(sum(mobile), 0)::BIGINT AS mobile_minutes, coalesce(sum(landline), 0)::BIGINT AS landline_minutes
FROM steps LEFT JOIN records USING (id_cliente)
WHERE group_size >= 10
GROUP BY id_cliente, coarsening, pais, provincia, sexo, edad, grupo_edad, group_size

SELECT grouping(grupo_edad, sexo, weekend)::INT AS rolled_up, grupo_edad, sexo, weekend, count(*) AS n_records,
       count(DISTINCT id_cliente) AS n_clients, coalesce(sum(mb), 0)::BIGINT AS total_mb,
       sum(minutes)::BIGINT AS call_minutes
FROM (SELECT *, isodow(dy) >= 5 AS weekend FROM dated JOIN clients USING (id_cliente))
GROUP BY CUBE (grupo_edad, sexo, weekend) HAVING count(*) > 0

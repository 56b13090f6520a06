WITH plans AS (SELECT id_cliente, if(bool_or(unlimited), 'unlimited', 'limited') AS kind FROM discounted GROUP BY 1)
SELECT dy AS fecha, coalesce(kind, 'unbilled') AS plan_type, count(*) AS n_clients, sum(day_mb)::BIGINT AS total_mb,
       sum(day_mb) / nullif(sum(sum(day_mb)) OVER (PARTITION BY dy), 0) AS day_share
FROM client_days LEFT JOIN plans USING (id_cliente)
GROUP BY dy, kind

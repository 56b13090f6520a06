SELECT id_cliente, dy AS fecha, day_mb,
       sum(day_mb) OVER (PARTITION BY id_cliente ORDER BY dy)::BIGINT AS running_mb,
       sum(day_mb) OVER (PARTITION BY id_cliente)::BIGINT AS total_mb
FROM client_days

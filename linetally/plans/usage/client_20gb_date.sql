SELECT id_cliente, min(dy) FILTER (so_far >= 20480) AS fecha_20_gb,
       first(so_far ORDER BY dy) FILTER (so_far >= 20480) AS mb_at_date, sum(day_mb)::BIGINT AS total_mb
FROM (SELECT *, sum(day_mb) OVER (PARTITION BY id_cliente ORDER BY dy)::BIGINT AS so_far FROM client_days)
GROUP BY id_cliente

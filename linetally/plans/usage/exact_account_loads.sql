-- Every client's exact load per day, from which approx_heavy_accounts picks.
SELECT dy AS fecha, id_cliente, sum(mb) AS load_mb, sum(sum(mb)) OVER (PARTITION BY dy) AS day_total_mb
FROM dated WHERE mb > 0
GROUP BY dy, id_cliente

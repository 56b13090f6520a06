SELECT today.id_cliente, today.dy AS fecha, today.day_mb, count(*)::INT AS baseline_days,
       avg(earlier.day_mb) AS baseline_mb
FROM client_days today
JOIN client_days earlier ON earlier.id_cliente = today.id_cliente AND today.dy - earlier.dy BETWEEN 1 AND 7
WHERE today.day_mb >= 1024
GROUP BY 1, 2, 3
HAVING count(*) >= 3 AND today.day_mb::HUGEINT * count(*) > 3 * sum(earlier.day_mb)

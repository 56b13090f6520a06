SELECT id_cliente, dy + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - dy - 1)::INT AS days_missing
FROM (SELECT *, lead(dy) OVER (PARTITION BY id_cliente ORDER BY dy) AS next_day FROM client_days)
WHERE next_day - dy > 1

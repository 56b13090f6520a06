SELECT id_cliente, min(dy) AS spell_start, max(dy) AS spell_end, count(*)::INT AS n_days
FROM (SELECT *, dy - row_number() OVER (PARTITION BY id_cliente ORDER BY dy)::INT AS anchor FROM silent_days)
GROUP BY id_cliente, anchor HAVING count(*) >= 3

WITH RECURSIVE kept(grupo_edad, step, mb, n) AS (
    SELECT grupo_edad, 0, mb::HUGEINT, count(*)
    FROM records JOIN clients USING (id_cliente) WHERE mb IS NOT NULL GROUP BY grupo_edad, mb
    UNION ALL
    SELECT grupo_edad, step + 1, mb, n
    FROM (
        SELECT *, (mb * s0 - s1) * (mb * s0 - s1) > 9 * (s0 * s2 - s1 * s1) AS outlying
        FROM (
            SELECT *, sum(n) OVER band AS s0, sum(n * mb) OVER band AS s1, sum(n * mb * mb) OVER band AS s2
            FROM kept WINDOW band AS (PARTITION BY grupo_edad)
        )
    )
    QUALIFY NOT outlying AND bool_or(outlying) OVER (PARTITION BY grupo_edad)
)
SELECT grupo_edad, max(sum(n)) OVER (PARTITION BY grupo_edad)::BIGINT AS n_values, sum(n)::BIGINT AS n_kept,
       step AS n_rounds, sum(n * mb) / sum(n) AS mean_mb,
       sqrt(sum(n) * sum(n * mb * mb) - sum(n * mb) * sum(n * mb)) / sum(n) AS stddev_mb, max(mb)::BIGINT AS max_kept_mb
FROM kept GROUP BY grupo_edad, step
QUALIFY step = max(step) OVER (PARTITION BY grupo_edad)

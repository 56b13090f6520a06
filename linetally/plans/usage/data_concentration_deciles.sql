WITH ranked AS (
    SELECT mb, 1 + 10 * (row_number() OVER (ORDER BY mb DESC, id_cliente) - 1) // count(*) OVER () AS tenth
    FROM (SELECT id_cliente, coalesce(sum(mb), 0)::BIGINT AS mb FROM records WHERE id_cliente IS NOT NULL GROUP BY 1)
)
SELECT tenth::INT AS decile, count(*) AS n_clients, min(mb) AS min_mb, max(mb) AS max_mb, sum(mb)::BIGINT AS total_mb,
       sum(mb) / nullif(sum(sum(mb)) OVER (), 0) AS share,
       sum(sum(mb)) OVER (ORDER BY tenth) / nullif(sum(sum(mb)) OVER (), 0) AS cumulative_share
FROM ranked GROUP BY tenth

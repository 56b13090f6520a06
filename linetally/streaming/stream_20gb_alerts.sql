WITH running AS (
    SELECT id_cliente, dy, left(dy::VARCHAR, 7) AS usage_month,
           sum(mb) OVER (PARTITION BY id_cliente, year(dy), month(dy) ORDER BY dy) AS so_far
    FROM dated WHERE mb > 0
)
SELECT id_cliente, usage_month, threshold_mb, min(dy) AS alert_date
FROM running JOIN (VALUES (16384), (20480)) thresholds(threshold_mb) ON so_far >= threshold_mb
GROUP BY ALL

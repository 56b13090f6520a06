-- The exact counts that approx_active_clients estimates.
WITH active AS (FROM dated WHERE mb > 0 OR sms > 0 OR mobile > 0 OR landline > 0)
SELECT period, period_start, count(*) AS n_records, count(DISTINCT id_cliente) AS n_clients
FROM (
    SELECT 'day' AS period, dy AS period_start, id_cliente FROM active
    UNION ALL SELECT 'week', date_trunc('week', dy)::DATE, id_cliente FROM active
    UNION ALL SELECT 'all', NULL, id_cliente FROM active
)
GROUP BY ALL

WITH placed AS (
    SELECT pais, provincia, dy, unnest([mb, sms, mobile, landline]) AS value,
           unnest(['consumo_datos_mb', 'sms_enviados', 'minutos_llamadas_movil', 'minutos_llamadas_fijo']) AS measure
    FROM records LEFT JOIN clientes USING (id_cliente) WHERE dy IS NOT NULL
),
samples AS (
    SELECT pais, provincia, dy + lag AS fecha, measure, value, lag = 0 AS today
    FROM placed, (VALUES (0), (7)) lags(lag) WHERE dy + lag IN (SELECT dy FROM records)
),
gaps AS (
    SELECT *, abs(
        count(if(today, value, NULL)) OVER up_to / nullif(count(if(today, value, NULL)) OVER whole, 0)
        - count(if(today, NULL, value)) OVER up_to / nullif(count(if(today, NULL, value)) OVER whole, 0)
    ) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY pais, provincia, fecha, measure), up_to AS (whole ORDER BY value)
)
SELECT pais, provincia, fecha, measure,
       count(value) FILTER (today) AS n_values, count(*) FILTER (today AND value IS NULL) AS n_null,
       count(value) FILTER (NOT today) AS baseline_values,
       count(*) FILTER (NOT today AND value IS NULL) AS baseline_null,
       max(gap) AS distance, distance > 1.95 * sqrt(1 / nullif(n_values, 0) + 1 / nullif(baseline_values, 0)) AS drifted
FROM gaps GROUP BY pais, provincia, fecha, measure

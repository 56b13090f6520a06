WITH points AS (
    FROM (
        SELECT edad AS x, avg(mb) AS consumo_datos_mb, avg(sms) AS sms_enviados,
               avg(mobile) AS minutos_llamadas_movil, avg(landline) AS minutos_llamadas_fijo
        FROM records JOIN clients USING (id_cliente) WHERE edad BETWEEN 18 AND 120 GROUP BY id_cliente, edad
    ) UNPIVOT (y FOR measure IN (COLUMNS(* EXCLUDE x)))
)
SELECT measure, count(y) AS n_clients,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (VALUES ('consumo_datos_mb'), ('sms_enviados'), ('minutos_llamadas_movil'), ('minutos_llamadas_fijo')) m(measure)
LEFT JOIN points USING (measure)
GROUP BY measure

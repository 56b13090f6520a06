WITH points AS (
    SELECT measure, if(sexo = 'F', y, NULL) AS f, if(sexo = 'M', y, NULL) AS m
    FROM (
        SELECT sexo, avg(mb) AS consumo_datos_mb, avg(mobile) AS minutos_llamadas_movil
        FROM dated JOIN clients USING (id_cliente) WHERE isodow(dy) >= 5 GROUP BY id_cliente, sexo
    ) UNPIVOT (y FOR measure IN (consumo_datos_mb, minutos_llamadas_movil))
)
SELECT measure, count(f) AS n_f, count(m) AS n_m, avg(f) AS mean_f, avg(m) AS mean_m,
       sqrt(var_samp(f) / n_f + var_samp(m) / n_m) AS std_error, (mean_f - mean_m) / nullif(std_error, 0) AS t_value
FROM (VALUES ('consumo_datos_mb'), ('minutos_llamadas_movil')) measures(measure) LEFT JOIN points USING (measure)
GROUP BY measure

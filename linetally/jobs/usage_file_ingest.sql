WITH classified AS (
    SELECT id_linea, fichero, string_split(linea, ',') AS f,
           CASE WHEN coalesce(linea, '') = '' THEN 'blank'
                WHEN f = ['id_cliente', 'consumo_datos_mb', 'sms_enviados',
                          'minutos_llamadas_movil', 'minutos_llamadas_fijo', 'fecha']
                    THEN 'header'
                WHEN len(f) <> 6 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_matches(linea, '^([0-9]{0,18},){5}') THEN 'bad_measure'
                WHEN length(f[6]) = 10 AND try_cast(f[6] AS DATE)::VARCHAR = f[6] THEN 'ok'
                ELSE 'bad_date' END AS status
    FROM ficheros_consumo
)
SELECT id_linea, fichero, status, try_cast(good[1] AS BIGINT) AS id_cliente,
       try_cast(good[2] AS BIGINT) AS consumo_datos_mb, try_cast(good[3] AS BIGINT) AS sms_enviados,
       try_cast(good[4] AS BIGINT) AS minutos_llamadas_movil, try_cast(good[5] AS BIGINT) AS minutos_llamadas_fijo,
       try_cast(good[6] AS DATE) AS fecha
FROM (SELECT *, if(status = 'ok', f, NULL) AS good FROM classified)

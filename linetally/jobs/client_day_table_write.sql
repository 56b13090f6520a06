SELECT id_cliente, dy AS fecha, count(*) AS n_records, sum(mb)::BIGINT AS consumo_datos_mb,
       sum(sms)::BIGINT AS sms_enviados, sum(mobile)::BIGINT AS minutos_llamadas_movil,
       sum(landline)::BIGINT AS minutos_llamadas_fijo
FROM dated
GROUP BY ALL

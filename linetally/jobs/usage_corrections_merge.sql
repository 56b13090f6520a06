SELECT id_cliente, dy AS fecha, consumo_datos_mb, sms_enviados, minutos_llamadas_movil, minutos_llamadas_fijo,
       if(day_mb IS NULL, 'inserted', 'replaced') AS origin
FROM deciding_corrections LEFT JOIN client_days USING (id_cliente, dy)
WHERE anulado IS NOT TRUE
UNION ALL
SELECT id_cliente, dy, sum(mb)::BIGINT, sum(sms)::BIGINT, sum(mobile)::BIGINT, sum(landline)::BIGINT, 'original'
FROM dated ANTI JOIN deciding_corrections USING (id_cliente, dy)
GROUP BY id_cliente, dy

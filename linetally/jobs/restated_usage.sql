FROM consumos_diarios ANTI JOIN deciding_corrections USING (id_cliente, fecha)
UNION ALL
SELECT id_cliente, consumo_datos_mb, sms_enviados, minutos_llamadas_movil, minutos_llamadas_fijo, fecha
FROM deciding_corrections WHERE anulado IS NOT TRUE

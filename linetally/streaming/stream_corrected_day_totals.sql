SELECT dy AS fecha, count(*) AS n_clients, count(id_correccion) AS n_corrected,
       sum(if(id_correccion IS NULL, day_mb, coalesce(consumo_datos_mb, 0)))::BIGINT AS total_mb
FROM client_days FULL JOIN deciding_corrections USING (id_cliente, dy)
WHERE anulado IS NOT TRUE
GROUP BY ALL

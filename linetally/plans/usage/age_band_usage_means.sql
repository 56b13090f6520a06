SELECT grupo_edad,
       avg(mb)::VARCHAR::DECIMAL(17, 2) AS media_datos_mb,
       avg(sms)::VARCHAR::DECIMAL(17, 2) AS media_sms,
       avg(mobile)::VARCHAR::DECIMAL(17, 2) AS media_minutos_movil,
       avg(landline)::VARCHAR::DECIMAL(17, 2) AS media_minutos_fijo
FROM records JOIN clients USING (id_cliente)
GROUP BY grupo_edad
ORDER BY grupo_edad

SELECT dy AS fecha, grupo_edad, count(*) AS n_records, coalesce(sum(mb), 0)::BIGINT AS total_mb,
       coalesce(sum(sms), 0)::BIGINT AS total_sms, coalesce(sum(mobile), 0)::BIGINT AS mobile_minutes,
       coalesce(sum(landline), 0)::BIGINT AS landline_minutes, avg(mb) AS mean_mb
FROM dated JOIN clients USING (id_cliente)
GROUP BY ALL

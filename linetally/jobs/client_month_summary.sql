SELECT id_cliente, grupo_edad,
       coalesce(n_previous, 0) AS n_previous, coalesce(amount_previous, 0) AS amount_previous,
       coalesce(n_current, 0) AS n_current, coalesce(amount_current, 0) AS amount_current,
       coalesce(sum(mb), 0)::BIGINT AS total_mb, coalesce(sum(sms), 0)::BIGINT AS total_sms,
       coalesce(sum(mobile), 0)::BIGINT AS mobile_minutes, coalesce(sum(landline), 0)::BIGINT AS landline_minutes,
       count(DISTINCT dy) AS usage_days
FROM clients LEFT JOIN billed USING (id_cliente) LEFT JOIN records USING (id_cliente)
GROUP BY ALL

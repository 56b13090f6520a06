SELECT outcome, count(*) AS n_records, count(DISTINCT id_cliente) AS n_clients, coalesce(sum(mb), 0)::BIGINT AS total_mb
FROM (
    SELECT id_cliente, mb,
           CASE WHEN id_cliente IS NULL THEN 'no_client'
                WHEN grupo_edad IS NULL THEN 'unknown_client'
                WHEN dy IS NULL THEN 'bad_date'
                WHEN mb IS NULL OR sms IS NULL OR mobile IS NULL OR landline IS NULL THEN 'missing_measure'
                WHEN mb < 0 OR sms < 0 OR mobile < 0 OR landline < 0 THEN 'negative_measure'
                WHEN row_number() OVER (PARTITION BY id_cliente, dy, mb, sms, mobile, landline) > 1 THEN 'repeat'
                ELSE 'ok' END AS outcome
    FROM records LEFT JOIN clients USING (id_cliente)
)
GROUP BY outcome

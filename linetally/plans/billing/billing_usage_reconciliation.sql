WITH used AS (
    SELECT id_cliente, count(*) AS n, sum(mb) AS mb,
           count(*) FILTER (mb > 0 OR sms > 0 OR mobile > 0 OR landline > 0) > 0 AS active
    FROM records GROUP BY id_cliente
)
SELECT id_cliente,
       CASE WHEN n_current IS NULL THEN if(active, 'unbilled_usage', NULL)
            WHEN n IS NULL THEN 'billed_no_records'
            WHEN NOT active THEN 'billed_idle' END AS finding,
       coalesce(n_current, 0) AS n_invoices, coalesce(amount_current, 0) AS total_importe,
       coalesce(n, 0) AS n_records, coalesce(mb, 0)::BIGINT AS total_mb
FROM (FROM billed WHERE n_current > 0) FULL JOIN used USING (id_cliente)
WHERE id_cliente IS NOT NULL AND finding IS NOT NULL

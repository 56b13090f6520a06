WITH holdings AS (
    SELECT id_cliente, id_oferta, count(source_month) AS n_baseline, count(id_mensaje) AS n_run,
           coalesce(sum(importe) FILTER (id_mensaje IS NULL), 0)::DECIMAL(27, 2) AS amount_baseline,
           coalesce(sum(importe) FILTER (id_mensaje IS NOT NULL), 0)::DECIMAL(27, 2) AS amount_run
    FROM (SELECT * EXCLUDE (fecha) FROM cur UNION ALL BY NAME FROM accepted_messages)
    WHERE id_cliente IS NOT NULL AND id_oferta IS NOT NULL
    GROUP BY id_cliente, id_oferta
),
present AS (
    SELECT id_cliente FROM clientes UNION SELECT id_cliente FROM deciding_movements
    EXCEPT SELECT id_cliente FROM deciding_movements WHERE operacion = 'baja'
)
SELECT id_cliente, id_oferta, id_cliente IN (FROM present) AS active, n_baseline, n_run, amount_baseline, amount_run,
       CASE WHEN id_cliente NOT IN (FROM present) THEN if(n_run = 0, 'closed', 'billed_inactive')
            WHEN n_run = 0 THEN 'missing'
            WHEN n_baseline = 0 THEN 'unexpected'
            WHEN n_baseline <> n_run THEN 'count_differs'
            WHEN amount_baseline <> amount_run THEN 'amount_differs'
            ELSE 'agrees' END AS finding
FROM holdings

WITH states AS (
    SELECT id_cliente, momento::DATE AS since, last(operacion ORDER BY momento, id_movimiento) AS operacion,
           lead(momento::DATE) OVER (PARTITION BY id_cliente ORDER BY momento::DATE) AS until
    FROM movements GROUP BY 1, 2
)
SELECT states.id_cliente, since AS cancelled_on, count(importe) AS n_invoices,
       coalesce(sum(importe), 0)::DECIMAL(27, 2) AS total_importe, max(dy) AS last_billed_on
FROM states
LEFT JOIN cur ON cur.id_cliente = states.id_cliente AND importe > 0 AND dy > since AND (until IS NULL OR dy < until)
WHERE operacion = 'baja'
GROUP BY ALL

SELECT *, (importe::DECIMAL(27, 2) * greatest(n_current - 1, 0))::DECIMAL(27, 2) AS excess_amount
FROM (
    SELECT id_cliente, id_oferta, importe, count(*) FILTER (source_month = 'previous') AS n_previous,
           count(*) FILTER (source_month = 'current') AS n_current
    FROM invoices WHERE id_cliente IS NOT NULL AND id_oferta IS NOT NULL AND importe IS NOT NULL GROUP BY ALL
)
WHERE n_previous > 1 OR n_current > 1

-- The exact counts that approx_returning_clients estimates, and the size of their union.
SELECT id_oferta, count(*) FILTER (in_previous) AS n_previous, count(*) FILTER (in_current) AS n_current,
       count(*) FILTER (in_previous AND in_current) AS n_both, count(*) AS n_either
FROM (
    SELECT id_oferta, bool_or(source_month = 'previous') AS in_previous, bool_or(source_month = 'current') AS in_current
    FROM invoices WHERE id_cliente IS NOT NULL AND id_oferta IS NOT NULL GROUP BY id_oferta, id_cliente
)
GROUP BY id_oferta

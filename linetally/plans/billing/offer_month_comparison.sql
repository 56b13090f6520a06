WITH lines AS (
    SELECT id_oferta, offers.unlimited IS NOT NULL AS listed, offers.importe AS list_price, source_month,
           invoices.importe AS amount, source_month = 'current' AND amount >= 0 AND amount < list_price AS below
    FROM offers FULL JOIN invoices USING (id_oferta)
)
SELECT id_oferta, listed, list_price,
       count(*) FILTER (source_month = 'previous') AS n_previous,
       coalesce(sum(amount) FILTER (source_month = 'previous'), 0)::DECIMAL(27, 2) AS revenue_previous,
       count(*) FILTER (source_month = 'current') AS n_current,
       coalesce(sum(amount) FILTER (source_month = 'current'), 0)::DECIMAL(27, 2) AS revenue_current,
       count(*) FILTER (below) AS n_below_list,
       coalesce(sum(list_price - amount) FILTER (below), 0)::DECIMAL(27, 2) AS shortfall
FROM lines WHERE id_oferta IS NOT NULL
GROUP BY ALL

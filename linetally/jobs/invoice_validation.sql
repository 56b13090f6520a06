SELECT source_month, id_cliente, id_oferta, invoices.importe, fecha,
       concat_ws(',',
           CASE WHEN id_cliente IS NULL THEN 'no_client' WHEN grupo_edad IS NULL THEN 'unknown_client' END,
           CASE WHEN id_oferta IS NULL THEN 'no_offer' WHEN unlimited IS NULL THEN 'unknown_offer' END,
           CASE WHEN invoices.importe IS NULL THEN 'bad_amount' WHEN invoices.importe < 0 THEN 'negative_amount' END,
           CASE WHEN dy IS NULL THEN 'bad_date' END
       ) AS faults
FROM invoices LEFT JOIN clients USING (id_cliente) LEFT JOIN offers USING (id_oferta)
WHERE faults <> ''

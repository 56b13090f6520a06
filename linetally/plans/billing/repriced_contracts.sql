WITH old AS (SELECT id_cliente, id_oferta, importe FROM prev WHERE importe IS NOT NULL),
new AS (SELECT id_cliente, id_oferta, importe FROM cur WHERE importe IS NOT NULL),
ended AS (
    SELECT *, row_number() OVER (PARTITION BY id_cliente, id_oferta ORDER BY importe DESC) AS pair_no
    FROM (FROM old EXCEPT ALL FROM new)
),
begun AS (
    SELECT *, row_number() OVER (PARTITION BY id_cliente, id_oferta ORDER BY importe DESC) AS pair_no
    FROM (FROM new EXCEPT ALL FROM old)
)
SELECT id_cliente, id_oferta, pair_no, ended.importe AS amount_previous, begun.importe AS amount_current,
       (begun.importe - ended.importe)::DECIMAL(18, 2) AS amount_change
FROM ended JOIN begun USING (id_cliente, id_oferta, pair_no)

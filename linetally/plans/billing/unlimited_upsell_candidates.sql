WITH candidates AS (
    FROM (SELECT id_cliente, sum(mb)::BIGINT AS total_mb FROM records GROUP BY 1 HAVING sum(mb) >= 20480)
    JOIN (SELECT id_cliente, max(importe) AS top_importe FROM discounted GROUP BY 1 HAVING NOT bool_or(unlimited))
    USING (id_cliente)
)
SELECT id_cliente, total_mb, top_importe, id_oferta AS suggested_offer, importe AS suggested_price
FROM candidates LEFT JOIN offers ON unlimited AND importe >= top_importe
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY importe, id_oferta) = 1

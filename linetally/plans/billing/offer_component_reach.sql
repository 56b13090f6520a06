WITH components AS (
    SELECT DISTINCT id_oferta, lower(trim(piece, ' ')) AS component
    FROM (SELECT id_oferta, unnest(string_split(descripcion, '+')) AS piece FROM offers)
)
SELECT component, count(DISTINCT id_oferta) AS n_offers, count(source_month) AS n_contracts,
       count(DISTINCT id_cliente) AS n_clients
FROM components LEFT JOIN cur USING (id_oferta)
WHERE component <> ''
GROUP BY component

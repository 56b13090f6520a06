WITH held AS (
    SELECT DISTINCT id_cliente, id_oferta AS offer FROM cur WHERE id_cliente IS NOT NULL AND id_oferta IS NOT NULL
),
premises AS (
    SELECT *, count(*) OVER (PARTITION BY a, b) AS n_premise
    FROM (
        SELECT id_cliente, offer AS a, NULL AS b FROM held
        UNION ALL SELECT id_cliente, x.offer, y.offer FROM held x JOIN held y USING (id_cliente) WHERE x.offer < y.offer
    )
),
outcomes AS (
    SELECT *, count(*) OVER (PARTITION BY offer) AS n_outcome, count(DISTINCT id_cliente) OVER () AS n_all FROM held
)
SELECT a AS if_offer_a, b AS if_offer_b, offer AS then_offer, count(*) AS n_clients,
       count(*) / n_premise AS confidence, count(*) / n_premise / (n_outcome / n_all) AS lift
FROM premises JOIN outcomes USING (id_cliente)
WHERE offer <> a AND offer IS DISTINCT FROM b
GROUP BY a, b, offer, n_premise, n_outcome, n_all
HAVING count(*) >= 2 AND count(*) * 1000 >= n_all

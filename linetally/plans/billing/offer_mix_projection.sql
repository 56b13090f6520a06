WITH RECURSIVE known AS (
    SELECT offer FROM (SELECT from_offer AS offer FROM main_offers UNION SELECT to_offer FROM main_offers)
    WHERE offer IS NOT NULL
),
moves AS (
    SELECT from_offer, to_offer, count(*) / sum(count(*)) OVER (PARTITION BY from_offer) AS share
    FROM main_offers GROUP BY from_offer, to_offer
    UNION ALL SELECT offer, offer, 1 FROM known ANTI JOIN main_offers ON from_offer = offer
),
months(ahead, offer, expected) AS (
    SELECT 0, to_offer, count(*)::DOUBLE FROM main_offers GROUP BY to_offer
    UNION ALL
    SELECT ahead + 1, to_offer, sum(expected * share) FROM months JOIN moves ON from_offer = offer
    WHERE ahead < 12 GROUP BY ALL
)
SELECT ahead::INT AS months_ahead, offer AS id_oferta, coalesce(expected, 0) AS expected_clients
FROM (SELECT offer, unnest(range(13)) AS ahead FROM known) LEFT JOIN months USING (ahead, offer)

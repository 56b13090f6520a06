SELECT from_offer, to_offer, count(*) AS n_clients, count(*) / sum(count(*)) OVER (PARTITION BY from_offer) AS share
FROM main_offers
GROUP BY from_offer, to_offer

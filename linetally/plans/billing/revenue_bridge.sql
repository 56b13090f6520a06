SELECT CASE WHEN id_cliente IS NULL THEN 'unassigned'
            WHEN n_previous = 0 THEN 'new'
            WHEN n_current = 0 THEN 'lost'
            WHEN billed.amount_current > billed.amount_previous THEN 'increased'
            WHEN billed.amount_current < billed.amount_previous THEN 'decreased'
            ELSE 'unchanged' END AS movement,
       count(id_cliente) AS n_clients,
       sum(amount_previous)::DECIMAL(27, 2) AS amount_previous,
       sum(amount_current)::DECIMAL(27, 2) AS amount_current,
       sum(amount_current - amount_previous)::DECIMAL(27, 2) AS amount_change
FROM billed
GROUP BY 1

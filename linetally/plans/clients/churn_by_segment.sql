SELECT pais, grupo_edad, n_previous > 1 AS multi_contract, count(*) AS n_clients,
       count(*) FILTER (n_current = 0) AS n_lost, count(*) FILTER (n_current = 0) / count(*) AS churn_rate,
       sum(if(n_current = 0, amount_previous, 0))::DECIMAL(27, 2) AS lost_amount
FROM clients JOIN billed USING (id_cliente)
WHERE n_previous > 0
GROUP BY ALL

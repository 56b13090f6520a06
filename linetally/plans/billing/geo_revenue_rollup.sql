SELECT CASE grouping(pais, provincia) WHEN 0 THEN 'province' WHEN 1 THEN 'country' ELSE 'total' END AS geo_level,
       pais, provincia, count(DISTINCT id_cliente) AS n_clients, count(*) AS n_contracts,
       coalesce(sum(importe), 0)::DECIMAL(27, 2) AS revenue,
       (sign(revenue) * (((abs(revenue) * 200)::HUGEINT + n_clients) // (2 * n_clients))::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(27, 2) AS revenue_per_client
FROM cur JOIN clients USING (id_cliente)
GROUP BY ROLLUP (pais, provincia) HAVING count(*) > 0

SELECT id_cliente,
       CASE WHEN n_previous > 0 AND n_current > 0 THEN 'continuing'
            WHEN n_current > 0 THEN 'new'
            WHEN n_previous > 0 THEN 'lost'
            ELSE 'unbilled' END AS status,
       grupo_edad IS NOT NULL AS registered,
       coalesce(n_previous, 0) AS n_previous, coalesce(n_current, 0) AS n_current
FROM clients FULL JOIN billed USING (id_cliente)
WHERE id_cliente IS NOT NULL

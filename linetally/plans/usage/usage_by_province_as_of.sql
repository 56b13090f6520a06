WITH governing AS (
    SELECT client_days.id_cliente, dy, operacion, pais, provincia
    FROM client_days JOIN movements ON movements.id_cliente = client_days.id_cliente AND momento::DATE <= dy
    QUALIFY row_number() OVER (PARTITION BY client_days.id_cliente, dy ORDER BY momento DESC, id_movimiento DESC) = 1
)
SELECT CASE WHEN operacion = 'baja' THEN 'cancelled'
            WHEN operacion IS NOT NULL OR grupo_edad IS NOT NULL THEN 'active'
            ELSE 'unknown' END AS client_state,
       CASE WHEN operacion IS NULL THEN clients.pais WHEN operacion <> 'baja' THEN governing.pais END AS pais,
       CASE WHEN operacion IS NULL THEN clients.provincia
            WHEN operacion <> 'baja' THEN governing.provincia END AS provincia,
       count(*) AS n_records, count(DISTINCT id_cliente) AS n_clients, coalesce(sum(mb), 0)::BIGINT AS total_mb
FROM dated LEFT JOIN governing USING (id_cliente, dy) LEFT JOIN clients USING (id_cliente)
GROUP BY 1, 2, 3

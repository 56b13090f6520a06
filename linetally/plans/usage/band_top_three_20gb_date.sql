WITH counted AS (FROM dated JOIN clients USING (id_cliente) WHERE mb IS NOT NULL),
leaders AS (
    SELECT id_cliente FROM counted GROUP BY grupo_edad, id_cliente
    QUALIFY row_number() OVER (PARTITION BY grupo_edad ORDER BY sum(mb) DESC, id_cliente) <= 3
),
pooled AS (
    SELECT *, sum(mb) OVER (PARTITION BY grupo_edad ORDER BY dy, mb DESC ROWS UNBOUNDED PRECEDING) AS so_far
    FROM counted JOIN leaders USING (id_cliente)
)
SELECT grupo_edad, min(dy) FILTER (so_far >= 20480) AS fecha_20_gb,
       sum(mb)::BIGINT AS datos_moviles_total_grupo_3_clientes
FROM pooled GROUP BY grupo_edad

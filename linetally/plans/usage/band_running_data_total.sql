SELECT grupo_edad, seq_no, id_cliente, dy AS fecha, mb AS consumo_datos_mb,
       sum(mb) OVER (PARTITION BY grupo_edad ORDER BY seq_no)::BIGINT AS running_mb,
       sum(mb) OVER (PARTITION BY grupo_edad)::BIGINT AS band_total_mb
FROM (
    SELECT *, row_number() OVER (PARTITION BY grupo_edad ORDER BY dy, mb DESC, id_cliente) AS seq_no
    FROM dated JOIN clients USING (id_cliente) WHERE mb IS NOT NULL
)

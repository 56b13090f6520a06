SELECT id_cliente, grupo_edad, total_mb,
       max(total_mb) OVER (PARTITION BY grupo_edad) AS band_max_mb, max(total_mb) OVER () AS overall_max_mb,
       total_mb / nullif(band_max_mb, 0) AS band_ratio, total_mb / nullif(overall_max_mb, 0) AS overall_ratio
FROM (SELECT id_cliente, coalesce(sum(mb), 0)::BIGINT AS total_mb FROM records GROUP BY 1)
JOIN clients USING (id_cliente)

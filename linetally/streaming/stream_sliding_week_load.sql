SELECT pais, provincia, dy - days_back AS window_start, count(*) AS n_records,
       coalesce(sum(mb), 0)::BIGINT AS total_mb, sum(minutes)::BIGINT AS call_minutes
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM dated JOIN clients USING (id_cliente))
GROUP BY ALL

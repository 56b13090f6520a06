SELECT pais, provincia, dy AS peak_date, sum(minutes)::BIGINT AS peak_minutes,
       sum(if(n_previous = 0, minutes, 0))::BIGINT AS new_minutes, new_minutes / nullif(peak_minutes, 0) AS new_share
FROM dated JOIN clients USING (id_cliente) LEFT JOIN billed USING (id_cliente)
GROUP BY pais, provincia, dy
QUALIFY row_number() OVER (PARTITION BY pais, provincia ORDER BY sum(minutes) DESC, dy) = 1

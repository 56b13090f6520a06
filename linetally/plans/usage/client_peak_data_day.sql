SELECT id_cliente, dy AS peak_date, day_mb AS peak_mb, isodow(dy)::INT AS iso_weekday,
       count(*) OVER (PARTITION BY id_cliente) AS n_days
FROM client_days
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY day_mb DESC, dy) = 1

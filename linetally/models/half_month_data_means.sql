-- The clients that second_half_data_forecast scores, with what they really used.
SELECT id_cliente, id_cliente % 5 = 0 AS held_out,
       avg(mb) FILTER (day(dy) <= 15) AS first_half_mb, avg(mb) FILTER (day(dy) > 15) AS actual_mb
FROM dated WHERE mb >= 0
GROUP BY id_cliente HAVING first_half_mb IS NOT NULL

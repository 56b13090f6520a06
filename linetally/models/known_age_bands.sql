-- The clients that age_band_from_usage scores, with their labels.
SELECT id_cliente, id_cliente % 5 = 0 AS held_out, if(edad BETWEEN 18 AND 120, grupo_edad, NULL) AS known_band
FROM clients SEMI JOIN records USING (id_cliente)

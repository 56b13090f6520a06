SELECT id_cliente, nombre, edad, round(score, 2)::DECIMAL(17, 2) AS coeficiente_cliente
FROM value_scores JOIN clients USING (id_cliente)
ORDER BY coeficiente_cliente DESC NULLS LAST

SELECT id_cliente, nombre, edad, r_mb AS datos_moviles_0_1, r_sms AS sms_0_1, r_mobile AS llamadas_movil_0_1,
       r_landline AS llamadas_fijo_0_1, round(score, 3)::DECIMAL(17, 3) AS coeficiente_cliente
FROM value_scores JOIN clients USING (id_cliente)
ORDER BY coeficiente_cliente DESC NULLS LAST

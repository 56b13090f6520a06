FROM clientes
UNION ALL
SELECT id_cliente, nombre, edad, sexo, provincia, pais
FROM deciding_movements ANTI JOIN clientes USING (id_cliente) WHERE operacion <> 'baja'

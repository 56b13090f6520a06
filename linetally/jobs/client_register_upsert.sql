SELECT id_cliente, nombre, edad, sexo, provincia, pais, id_movimiento AS last_movement
FROM (FROM movements UNION ALL BY NAME FROM clientes)
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY momento DESC NULLS LAST, id_movimiento DESC) = 1
    AND operacion IS DISTINCT FROM 'baja'

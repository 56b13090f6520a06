WITH states AS (
    SELECT *, if(operacion = 'baja', 'absent', json_array(nombre, edad, sexo, provincia, pais)::VARCHAR) AS entry
    FROM (FROM movements UNION ALL BY NAME FROM clientes)
    QUALIFY row_number() OVER (PARTITION BY id_cliente, momento ORDER BY id_movimiento DESC) = 1
),
changes AS (
    FROM states QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY id_cliente ORDER BY momento NULLS FIRST)
)
SELECT id_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY momento NULLS FIRST)::INT AS version_no,
       nombre, edad, sexo, provincia, pais, momento AS valid_from, valid_to
FROM (SELECT *, lead(momento) OVER (PARTITION BY id_cliente ORDER BY momento NULLS FIRST) AS valid_to FROM changes)
WHERE entry <> 'absent'

WITH spaced AS (
    SELECT id_cliente, edad,
           nullif(trim(
               regexp_replace(COLUMNS(['nombre', 'sexo', 'provincia', 'pais']), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' '
           ), '')
    FROM clientes
),
tidy AS (
    SELECT id_cliente, nombre, if(edad BETWEEN 1 AND 120, edad, NULL) AS edad,
           if(sexo IN ('m', 'M', 'f', 'F'), upper(sexo), NULL) AS sexo,
           upper(provincia) AS provincia, upper(pais) AS pais
    FROM spaced
)
SELECT tidy.*,
       tidy.nombre IS DISTINCT FROM raw.nombre OR tidy.sexo IS DISTINCT FROM raw.sexo
           OR tidy.edad IS DISTINCT FROM raw.edad AS changed
FROM tidy JOIN clientes raw USING (id_cliente)

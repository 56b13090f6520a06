SELECT id_cliente, page_no, nombre, pais, count(*)::INT AS n_lines, coalesce(sum(due), 0)::DECIMAL(27, 2) AS page_total,
       coalesce(sum(sum(due)) OVER (PARTITION BY id_cliente), 0)::DECIMAL(27, 2) AS statement_total
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY id_cliente ORDER BY due DESC NULLS LAST) + 99) // 100)::INT AS page_no
    FROM priced JOIN clients USING (id_cliente)
)
GROUP BY id_cliente, page_no, nombre, pais

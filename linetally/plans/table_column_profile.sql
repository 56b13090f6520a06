WITH cells AS (
    SELECT 'clientes' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clientes) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ofertas', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ofertas) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'facturas_mes_ant', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM facturas_mes_ant) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'facturas_mes_actual', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM facturas_mes_actual)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'consumos_diarios', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM consumos_diarios) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT table_name, column_name, if(column_name = 'importe' AND cell = '-0.0', '0.0', cell) AS val, count(*) AS n
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (val IS NULL), 0)::BIGINT AS n_null, count(val) AS n_distinct,
       coalesce(max(n) FILTER (val IS NOT NULL), 0) AS top_count, n_distinct = n_rows AS is_key
FROM information_schema.columns LEFT JOIN counts USING (table_name, column_name)
WHERE table_name IN ('clientes', 'ofertas', 'facturas_mes_ant', 'facturas_mes_actual', 'consumos_diarios')
GROUP BY table_name, column_name

WITH described AS (
    SELECT id_oferta, descripcion,
           regexp_extract_all(descripcion, '(?i)móvil[\s\pZ]+([0-9]+(?:[.,][0-9]+)?)[\s\pZ]*GB', 1) AS amounts
    FROM offers
),
included AS (
    SELECT id_oferta,
           coalesce(list_sum([1024 * replace(amount, ',', '.')::DOUBLE FOR amount IN amounts]), 0) AS included_mb,
           regexp_matches(descripcion, '(?i)móvil[^+]*datos[\s\pZ]+ilimitados') AS boundless,
           trim(descripcion) <> '' AND len(amounts) = len(regexp_extract_all(descripcion, '(?i)móvil')) AS known
    FROM described
),
allowances AS (
    SELECT id_cliente, count(*) AS n_contracts, count(*) FILTER (known IS NOT TRUE) AS n_unknown,
           try_cast(floor(coalesce(sum(included_mb), 0)) AS BIGINT) AS allowance_mb
    FROM cur LEFT JOIN included USING (id_oferta) GROUP BY id_cliente HAVING bool_or(boundless) IS NOT TRUE
)
SELECT id_cliente, n_contracts, n_unknown, allowance_mb, sum(mb)::BIGINT AS total_mb,
       total_mb - allowance_mb AS overage_mb
FROM allowances JOIN records USING (id_cliente)
GROUP BY id_cliente, n_contracts, n_unknown, allowance_mb HAVING sum(mb) > allowance_mb

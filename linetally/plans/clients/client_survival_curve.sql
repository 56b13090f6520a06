WITH states AS (
    SELECT id_cliente, momento, edad, operacion IS DISTINCT FROM 'baja' AS present
    FROM (FROM movements UNION ALL BY NAME FROM clientes)
    QUALIFY row_number() OVER (PARTITION BY id_cliente, momento ORDER BY id_movimiento DESC) = 1
),
turns AS (
    FROM states QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY id_cliente ORDER BY momento NULLS FIRST)
),
stays AS (
    SELECT *, lead(momento) OVER (PARTITION BY id_cliente ORDER BY momento NULLS FIRST) AS ended FROM turns
),
lengths AS (
    SELECT if(momento IS NULL, 'existing', 'joined') AS cohort,
           CASE WHEN edad < 26 THEN 1 WHEN edad <= 40 THEN 2 WHEN edad <= 65 THEN 3 ELSE 4 END AS grupo_edad,
           (coalesce(ended, last_moment)::DATE - coalesce(momento, first_moment)::DATE)::INT AS n_days,
           count(ended) AS n_cancelled, count(*) - count(ended) AS n_censored
    FROM stays, (SELECT min(momento) AS first_moment, max(momento) AS last_moment FROM movements)
    WHERE present AND first_moment IS NOT NULL
    GROUP BY ALL
),
risks AS (
    SELECT cohort, grupo_edad, n_days,
           sum(n_cancelled + n_censored) OVER (PARTITION BY cohort, grupo_edad ORDER BY n_days DESC)::BIGINT
               AS n_at_risk,
           n_cancelled, n_censored
    FROM lengths
)
SELECT *, product(1 - n_cancelled / n_at_risk) OVER (PARTITION BY cohort, grupo_edad ORDER BY n_days) AS survival
FROM risks

-- A binary search: the cap `low` always meets the target and `high` never does.
WITH RECURSIVE demands AS (SELECT dy, sum(mb) AS demand FROM dated WHERE mb > 0 GROUP BY dy, id_cliente),
bounds(dy, low, high) AS (
    SELECT dy, 0::HUGEINT, max(demand) FROM demands GROUP BY dy
    UNION ALL
    SELECT dy, if(fits, middle, low), if(fits, high, middle)
    FROM (
        SELECT dy, low, high, (low + high) // 2 AS middle,
               100 * sum(least(demand, (low + high) // 2)) <= 85 * sum(demand) AS fits
        FROM bounds JOIN demands USING (dy) WHERE high - low > 1 GROUP BY dy, low, high
    )
)
SELECT dy AS fecha, sum(demand)::BIGINT AS demand_mb, low::BIGINT AS cap_mb,
       sum(least(demand, low))::BIGINT AS served_mb, count(*) FILTER (demand > low) AS n_capped
FROM bounds JOIN demands USING (dy) WHERE high - low = 1
GROUP BY dy, low

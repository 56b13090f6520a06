WITH members AS (
    SELECT id_cliente, coalesce(mb, 0) AS a, coalesce(sms, 0) AS b, coalesce(mobile, 0) AS c, coalesce(landline, 0) AS d
    FROM single_contract_totals
)
SELECT id_cliente, a AS total_mb, b AS total_sms, c AS mobile_minutes, d AS landline_minutes
FROM members me
WHERE NOT EXISTS (
    SELECT 1 FROM members rival
    WHERE rival.a >= me.a AND rival.b >= me.b AND rival.c >= me.c AND rival.d >= me.d
      AND (rival.a > me.a OR rival.b > me.b OR rival.c > me.c OR rival.d > me.d)
)

SELECT isodow(dy)::INT AS iso_weekday, isodow(dy) >= 5 AS weekend, count(DISTINCT dy) AS n_dates,
       count(*) AS n_records, coalesce(sum(mb), 0)::BIGINT AS total_mb, coalesce(sum(sms), 0)::BIGINT AS total_sms,
       coalesce(sum(mobile), 0)::BIGINT AS mobile_minutes, coalesce(sum(landline), 0)::BIGINT AS landline_minutes,
       avg(mb) AS mb_per_record
FROM records WHERE dy IS NOT NULL
GROUP BY ALL

WITH d AS (SELECT Date, ((loaded_at AT TIME ZONE 'UTC')::DATE - Date) AS delay FROM weekly_sales)
SELECT Date, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE delay > 7)::BIGINT AS n_late,
       max(delay)::INTEGER AS max_delay_days,
       (count(*) FILTER (WHERE delay > 7) / count(*))::DOUBLE AS late_share
FROM d GROUP BY Date

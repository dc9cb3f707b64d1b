SELECT Store, Dept, Date, IsHoliday,
  CASE WHEN dayofweek(Date) <> 5 THEN 'not_friday'
       WHEN Date < DATE '2012-11-02' OR Date > DATE '2013-07-26' THEN 'beyond_horizon'
       ELSE 'ok' END AS status,
  (count(*) OVER (PARTITION BY Store, Dept, Date))::BIGINT AS dup_count
FROM score_rows

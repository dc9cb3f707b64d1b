WITH s AS (
  SELECT Store, Dept, Date,
         CASE WHEN NOT isfinite(Weekly_Sales) AND NOT isinf(Weekly_Sales) THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
         IsHoliday, loaded_at
  FROM weekly_sales),
U AS (SELECT * FROM s WHERE Weekly_Sales IS NOT NULL AND dayofweek(Date) = 5),
H AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, loaded_at FROM U
  QUALIFY row_number() OVER (PARTITION BY Store, Dept, Date
                             ORDER BY loaded_at DESC, Weekly_Sales DESC) = 1),
V AS (SELECT 'valid' AS scope, v.IsHoliday, l.Store IS NOT NULL AS has_lag
      FROM H v LEFT JOIN H l ON l.Store = v.Store AND l.Dept = v.Dept
                            AND l.Date = v.Date - 364 AND l.Date <= DATE '2011-10-28'
      WHERE v.Date BETWEEN DATE '2011-11-04' AND DATE '2012-07-27'),
SR AS (SELECT 'scoring' AS scope, r.IsHoliday, l.Store IS NOT NULL AS has_lag
      FROM score_rows r LEFT JOIN H l ON l.Store = r.Store AND l.Dept = r.Dept
                                     AND l.Date = r.Date - 364),
A AS (SELECT * FROM V UNION ALL SELECT * FROM SR)
SELECT scope, count(*)::BIGINT AS n_rows,
       (sum(CASE WHEN IsHoliday THEN 5.0 ELSE 0.0 END)
        / sum(CASE WHEN IsHoliday THEN 5.0 ELSE 1.0 END))::DOUBLE AS holiday_weight_share,
       avg(CASE WHEN has_lag THEN 1.0 ELSE 0.0 END)::DOUBLE AS real_lag_share
FROM A GROUP BY scope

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
r AS (SELECT Store, Dept, count(*)::BIGINT AS n_rows FROM score_rows GROUP BY Store, Dept),
l AS (SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM U WHERE U.Store = r.Store AND U.Dept = r.Dept) THEN 'own'
            WHEN EXISTS (SELECT 1 FROM U WHERE U.Dept = r.Dept) THEN 'dept'
            WHEN EXISTS (SELECT 1 FROM U WHERE U.Store = r.Store) THEN 'store'
            ELSE 'global' END AS lvl,
             EXISTS (SELECT 1 FROM U WHERE U.Store = r.Store) AS store_known FROM r)
SELECT Store, Dept, n_rows, lvl AS fallback_level, store_known FROM l WHERE lvl <> 'own'

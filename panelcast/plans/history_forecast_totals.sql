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
F AS (SELECT * FROM H),
R AS (SELECT Store, Dept, Date, IsHoliday FROM score_rows),
sm AS (SELECT Store, Dept, avg(Weekly_Sales) AS m FROM F GROUP BY Store, Dept),
dm AS (SELECT Dept, avg(Weekly_Sales) AS m FROM F GROUP BY Dept),
tm AS (SELECT Store, avg(Weekly_Sales) AS m FROM F GROUP BY Store),
gm AS (SELECT avg(Weekly_Sales) AS m FROM F),
P AS (
  SELECT R.*, l.Weekly_Sales AS lag,
         coalesce(l.Weekly_Sales, sm.m, dm.m, tm.m, gm.m) AS p
  FROM R
  LEFT JOIN F l ON l.Store = R.Store AND l.Dept = R.Dept AND l.Date = R.Date - 364
  LEFT JOIN sm ON sm.Store = R.Store AND sm.Dept = R.Dept
  LEFT JOIN dm ON dm.Dept = R.Dept
  LEFT JOIN tm ON tm.Store = R.Store
  CROSS JOIN gm)
SELECT 'history' AS kind, Date, (sum(Weekly_Sales) / 1e6)::DOUBLE AS total_millions,
       count(*)::BIGINT AS n_rows FROM H GROUP BY Date
UNION ALL
SELECT 'forecast' AS kind, Date, (sum(p) / 1e6)::DOUBLE AS total_millions,
       count(*)::BIGINT AS n_rows FROM P GROUP BY Date

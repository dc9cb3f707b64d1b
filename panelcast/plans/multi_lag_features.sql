WITH sales AS (
  SELECT Store, Dept, Date,
         CASE WHEN NOT isfinite(Weekly_Sales) AND NOT isinf(Weekly_Sales) THEN NULL ELSE Weekly_Sales END AS y, loaded_at
  FROM weekly_sales),
H AS (
  SELECT Store, Dept, Date, y FROM sales WHERE y IS NOT NULL AND dayofweek(Date) = 5
  QUALIFY row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC, y DESC) = 1),
series AS (SELECT Store, Dept, avg(y) AS m FROM H GROUP BY Store, Dept),
dept AS (SELECT Dept, avg(y) AS m FROM H GROUP BY Dept),
store AS (SELECT Store, avg(y) AS m FROM H GROUP BY Store),
R AS (
  SELECT r.Store, r.Dept, r.Date, a.y AS a, b.y AS b,
         coalesce(series.m, dept.m, store.m, (SELECT avg(y) FROM H)) AS m
  FROM score_rows r
  LEFT JOIN H a ON a.Store = r.Store AND a.Dept = r.Dept AND a.Date = r.Date - 364
  LEFT JOIN H b ON b.Store = r.Store AND b.Dept = r.Dept AND b.Date = r.Date - 728
  LEFT JOIN series ON series.Store = r.Store AND series.Dept = r.Dept
  LEFT JOIN dept ON dept.Dept = r.Dept
  LEFT JOIN store ON store.Store = r.Store)
SELECT Store, Dept, Date, coalesce(a, m) AS lag_52, (a IS NULL)::INTEGER AS lag_52_missing,
       coalesce(b, m) AS lag_104, (b IS NULL)::INTEGER AS lag_104_missing
FROM R

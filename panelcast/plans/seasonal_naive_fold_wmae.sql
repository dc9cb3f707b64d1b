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
folds AS (SELECT * FROM (VALUES (1, DATE '2012-02-03', DATE '2012-04-27'),
                                (2, DATE '2012-05-04', DATE '2012-07-27'),
                                (3, DATE '2012-08-03', DATE '2012-10-26')) t(fold, vs, ve)),
F AS (SELECT f.fold, H.* FROM H JOIN folds f ON H.Date < f.vs),
V AS (SELECT f.fold, H.Store, H.Dept, H.Date, H.Weekly_Sales AS y,
             CASE WHEN H.IsHoliday THEN 5.0 ELSE 1.0 END AS w
      FROM H JOIN folds f ON H.Date BETWEEN f.vs AND f.ve),
sm AS (SELECT fold, Store, Dept, avg(Weekly_Sales) AS m FROM F GROUP BY fold, Store, Dept),
dm AS (SELECT fold, Dept, avg(Weekly_Sales) AS m FROM F GROUP BY fold, Dept),
tm AS (SELECT fold, Store, avg(Weekly_Sales) AS m FROM F GROUP BY fold, Store),
gm AS (SELECT fold, avg(Weekly_Sales) AS m FROM F GROUP BY fold),
P AS (
  SELECT V.fold, V.y, V.w, coalesce(l.Weekly_Sales, sm.m, dm.m, tm.m, gm.m) AS p
  FROM V
  LEFT JOIN F l ON l.fold = V.fold AND l.Store = V.Store AND l.Dept = V.Dept
               AND l.Date = V.Date - 364
  LEFT JOIN sm ON sm.fold = V.fold AND sm.Store = V.Store AND sm.Dept = V.Dept
  LEFT JOIN dm ON dm.fold = V.fold AND dm.Dept = V.Dept
  LEFT JOIN tm ON tm.fold = V.fold AND tm.Store = V.Store
  LEFT JOIN gm ON gm.fold = V.fold),
fs AS (SELECT fold, count(*) AS n_valid, sum(w * abs(y - p)) / sum(w) AS wmae
      FROM P GROUP BY fold)
SELECT f.fold::INTEGER AS fold, f.vs AS valid_start, f.ve AS valid_end,
       coalesce(fs.n_valid, 0)::BIGINT AS n_valid, fs.wmae::DOUBLE AS wmae,
       (avg(fs.wmae) OVER ())::DOUBLE AS mean_wmae
FROM folds f LEFT JOIN fs ON fs.fold = f.fold

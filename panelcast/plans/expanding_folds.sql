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
                                (3, DATE '2012-08-03', DATE '2012-10-26')) t(fold, vs, ve))
SELECT f.fold::INTEGER AS fold, H.Store, H.Dept, H.Date,
       CASE WHEN H.Date < f.vs THEN 'train' ELSE 'valid' END AS role
FROM H JOIN folds f ON H.Date <= f.ve

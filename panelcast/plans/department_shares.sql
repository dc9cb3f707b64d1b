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
ds AS (SELECT Store, Dept, sum(Weekly_Sales) AS dept_sum FROM H GROUP BY Store, Dept),
ss AS (SELECT Store, sum(Weekly_Sales) AS store_sum FROM H GROUP BY Store),
sh AS (SELECT ds.Store, ds.Dept, ds.dept_sum, ss.store_sum,
              CASE WHEN ss.store_sum <> 0 THEN ds.dept_sum / ss.store_sum END AS share
       FROM ds JOIN ss ON ss.Store = ds.Store)
SELECT Store, Dept, dept_sum::DOUBLE AS dept_sum, store_sum::DOUBLE AS store_sum,
       share::DOUBLE AS share FROM sh

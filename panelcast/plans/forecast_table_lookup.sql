WITH s AS (
  SELECT Store, Dept, Date,
         CASE WHEN NOT isfinite(Weekly_Sales) AND NOT isinf(Weekly_Sales) THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
         IsHoliday, loaded_at
  FROM weekly_sales),
U AS (SELECT * FROM s WHERE Weekly_Sales IS NOT NULL AND dayofweek(Date) = 5),
H AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, loaded_at FROM U
  QUALIFY row_number() OVER (PARTITION BY Store, Dept, Date
                             ORDER BY loaded_at DESC, Weekly_Sales DESC) = 1)
SELECT v.Store, v.Dept, v.Date, v.Weekly_Sales AS y,
       CASE WHEN v.IsHoliday THEN 5.0 ELSE 1.0 END AS w,
       coalesce(l.Weekly_Sales, 0.0) AS yhat, l.Store IS NOT NULL AS found
FROM H v
LEFT JOIN H l ON l.Store = v.Store AND l.Dept = v.Dept AND l.Date = v.Date - 364
             AND l.Date <= DATE '2011-10-28'
WHERE v.Date BETWEEN DATE '2011-11-04' AND DATE '2012-07-27'

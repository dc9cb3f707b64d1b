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
sc AS (SELECT Store, Dept, greatest(avg(abs(Weekly_Sales)), 1.0) AS scale FROM H GROUP BY Store, Dept),
wk AS (SELECT (DATE '2012-10-26' - (7 * (51 - j))::INTEGER)::DATE AS Date, j FROM (SELECT unnest(generate_series(0, 51)) AS j)),
X AS (SELECT sc.Store, sc.Dept, wk.j, coalesce(H.Weekly_Sales, 0.0) / sc.scale AS x
      FROM sc CROSS JOIN wk LEFT JOIN H ON H.Store = sc.Store AND H.Dept = sc.Dept AND H.Date = wk.Date),
K AS (SELECT * FROM (VALUES (7), (13), (25)) t(kernel)),
O AS (SELECT kernel, unnest(generate_series(-((kernel - 1) // 2), (kernel - 1) // 2)) AS o FROM K),
TR AS (SELECT O.kernel, X.Store, X.Dept, X.j, X.x, avg(X2.x) AS trend
       FROM X JOIN O ON true
       JOIN X X2 ON X2.Store = X.Store AND X2.Dept = X.Dept AND X2.j = least(51, greatest(0, X.j + O.o))
       GROUP BY O.kernel, X.Store, X.Dept, X.j, X.x)
SELECT kernel::INTEGER AS kernel, Store, Dept, list(trend ORDER BY j) AS trend,
       list(x - trend ORDER BY j) AS season
FROM TR GROUP BY kernel, Store, Dept

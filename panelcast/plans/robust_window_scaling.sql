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
hi AS (SELECT max(Date) AS hi FROM H),
sr AS (SELECT DISTINCT Store, Dept FROM H),
wk AS (SELECT ((SELECT hi FROM hi) - (7 * (103 - j))::INTEGER)::DATE AS Date, j FROM (SELECT unnest(generate_series(0, 103)) AS j)),
X AS (SELECT sr.Store, sr.Dept, wk.j, coalesce(H.Weekly_Sales, 0.0) AS x
      FROM sr CROSS JOIN wk LEFT JOIN H ON H.Store = sr.Store AND H.Dept = sr.Dept AND H.Date = wk.Date),
C AS (SELECT Store, Dept, median(x) AS center FROM X GROUP BY Store, Dept),
SD AS (SELECT X.Store, X.Dept, median(abs(X.x - C.center)) AS dev FROM X JOIN C USING (Store, Dept)
      GROUP BY X.Store, X.Dept),
Z AS (SELECT X.Store, X.Dept, C.center, CASE WHEN SD.dev = 0 THEN 1.0 ELSE SD.dev END AS spread,
             list((X.x - C.center) / CASE WHEN SD.dev = 0 THEN 1.0 ELSE SD.dev END ORDER BY X.j) AS z
      FROM X JOIN C USING (Store, Dept) JOIN SD USING (Store, Dept)
      GROUP BY X.Store, X.Dept, C.center, SD.dev)
SELECT Store, Dept, center::DOUBLE AS center, spread::DOUBLE AS spread, z FROM Z

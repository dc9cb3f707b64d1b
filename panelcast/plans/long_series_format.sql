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
b AS (SELECT min(Date) AS lo, max(Date) AS hi FROM H),
sr AS (SELECT DISTINCT Store, Dept FROM H),
wk AS (SELECT (lo + (7 * i)::INTEGER)::DATE AS Date, i::INTEGER AS week_index
       FROM (SELECT lo, unnest(generate_series(0, (hi - lo) // 7)) AS i FROM b)),
G AS (SELECT sr.Store, sr.Dept, wk.Date, wk.week_index, coalesce(H.Weekly_Sales, 0.0) AS y,
             H.Store IS NOT NULL AS observed
      FROM sr CROSS JOIN wk
      LEFT JOIN H ON H.Store = sr.Store AND H.Dept = sr.Dept AND H.Date = wk.Date)
SELECT CAST(Store AS VARCHAR) || '_' || CAST(Dept AS VARCHAR) AS unique_id, Date AS ds, y, observed
FROM G

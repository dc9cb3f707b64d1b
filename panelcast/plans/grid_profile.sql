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
C AS (SELECT DISTINCT Store, Dept, Date FROM U),
b AS (SELECT min(Date) AS lo, max(Date) AS hi, ((max(Date) - min(Date)) // 7 + 1)::INTEGER AS T FROM C),
I AS (SELECT Store, Dept, ((Date - (SELECT lo FROM b)) // 7)::INTEGER AS i FROM C),
sr AS (SELECT DISTINCT Store, Dept FROM C),
W AS (SELECT sr.Store, sr.Dept, e FROM sr,
             (SELECT unnest(generate_series(52, (SELECT T FROM b) - 39)) AS e) es),
NW AS (SELECT count(*) AS n FROM W WHERE EXISTS (
         SELECT 1 FROM I WHERE I.Store = W.Store AND I.Dept = W.Dept AND I.i BETWEEN W.e AND W.e + 38))
SELECT (SELECT count(*) FROM sr)::BIGINT AS n_series, coalesce((SELECT T FROM b), 0)::INTEGER AS n_weeks,
       ((SELECT count(*) FROM sr) * coalesce((SELECT T FROM b), 0))::BIGINT AS n_cells,
       ((SELECT count(*) FROM C) / ((SELECT count(*) FROM sr) * (SELECT T FROM b)))::DOUBLE AS observed_share,
       (SELECT n FROM NW)::BIGINT AS n_windows

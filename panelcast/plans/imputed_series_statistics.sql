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
c AS (SELECT DISTINCT Store, Dept, Date FROM score_rows),
st AS (SELECT Store, Dept, avg(Weekly_Sales) AS m, coalesce(stddev_samp(Weekly_Sales), 0.0) AS sd,
              median(Weekly_Sales) AS med, avg(CASE WHEN IsHoliday THEN Weekly_Sales END) AS hm
       FROM H GROUP BY Store, Dept),
dm AS (SELECT Dept, avg(Weekly_Sales) AS m FROM H GROUP BY Dept),
tm AS (SELECT Store, avg(Weekly_Sales) AS m FROM H GROUP BY Store),
gm AS (SELECT avg(Weekly_Sales) AS m FROM H),
J AS (
  SELECT c.Store, c.Dept, c.Date, st.m, st.sd, st.med, st.hm, l.Weekly_Sales AS lag,
         coalesce(dm.m, tm.m, gm.m) AS f,
         CASE WHEN dm.m IS NOT NULL THEN 'dept' WHEN tm.m IS NOT NULL THEN 'store'
              ELSE 'global' END AS fsrc
  FROM c
  LEFT JOIN st ON st.Store = c.Store AND st.Dept = c.Dept
  LEFT JOIN H l ON l.Store = c.Store AND l.Dept = c.Dept AND l.Date = c.Date - 364
  LEFT JOIN dm ON dm.Dept = c.Dept
  LEFT JOIN tm ON tm.Store = c.Store
  CROSS JOIN gm)
SELECT Store, Dept, Date, coalesce(m, f)::DOUBLE AS series_mean,
       coalesce(sd, 0.0)::DOUBLE AS series_std, coalesce(med, f)::DOUBLE AS series_median,
       coalesce(hm, f)::DOUBLE AS series_holiday_mean,
       (m IS NULL)::INTEGER AS is_new_series,
       coalesce(lag, coalesce(m, f))::DOUBLE AS lag_52,
       (lag IS NULL)::INTEGER AS lag_52_missing,
       CASE WHEN m IS NOT NULL THEN 'own' ELSE fsrc END AS fallback_level
FROM J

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
      LEFT JOIN H ON H.Store = sr.Store AND H.Dept = sr.Dept AND H.Date = wk.Date),
sc AS (SELECT Store, Dept, greatest(avg(abs(Weekly_Sales)), 1.0) AS scale FROM H GROUP BY Store, Dept),
SG AS (SELECT G.Store, G.Dept, G.week_index AS i, G.y / sc.scale AS s,
              CASE WHEN G.observed THEN 1.0 ELSE 0.0 END AS o,
              CASE WHEN G.Date IN (SELECT Date FROM holiday_weeks) THEN 5.0 ELSE 1.0 END AS h
       FROM G JOIN sc USING (Store, Dept)),
TT AS (SELECT count(*) AS T FROM wk),
W AS (SELECT sc.Store, sc.Dept, e, j FROM sc,
             (SELECT unnest(generate_series(52, (SELECT T FROM TT) - 39)) AS e),
             (SELECT unnest(generate_series(0, 38)) AS j)),
E AS (SELECT W.Store, W.Dept, W.e, t.o * t.h AS w, abs(t.s - p.s) AS err
      FROM W JOIN SG t ON t.Store = W.Store AND t.Dept = W.Dept AND t.i = W.e + W.j
             JOIN SG p ON p.Store = W.Store AND p.Dept = W.Dept AND p.i = W.e - 52 + W.j)
SELECT Store, Dept, e::INTEGER AS e, (sum(w * err) / greatest(sum(w), 1.0))::DOUBLE AS loss,
       sum(w)::DOUBLE AS weight_sum
FROM E GROUP BY Store, Dept, e HAVING sum(w) > 0

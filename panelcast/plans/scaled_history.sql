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
cuts AS (SELECT * FROM (VALUES (DATE '2011-10-28'), (DATE '2012-10-26')) t(cutoff)),
HC AS (SELECT c.cutoff, H.* FROM H JOIN cuts c ON H.Date <= c.cutoff),
sc AS (SELECT cutoff, Store, Dept, count(*)::BIGINT AS n_obs,
              greatest(avg(abs(Weekly_Sales)), 1.0) AS scale
       FROM HC GROUP BY cutoff, Store, Dept),
b AS (SELECT min(Date) AS lo FROM H),
cw AS (SELECT c.cutoff, (b.lo + (7 * i)::INTEGER)::DATE AS Date, i::INTEGER AS i
       FROM (SELECT cutoff, unnest(generate_series(0, (cutoff - (SELECT lo FROM b)) // 7)) AS i FROM cuts) c,
            b),
SG AS (SELECT sc.cutoff, sc.Store, sc.Dept, sc.scale, cw.i, cw.Date,
              coalesce(HC.Weekly_Sales, 0.0) / sc.scale AS s, HC.Store IS NOT NULL AS observed,
              CASE WHEN HC.Store IS NOT NULL THEN 1.0 ELSE 0.0 END AS o,
              CASE WHEN cw.Date IN (SELECT Date FROM holiday_weeks) THEN 5.0 ELSE 1.0 END AS h
       FROM sc JOIN cw ON cw.cutoff = sc.cutoff
       LEFT JOIN HC ON HC.cutoff = sc.cutoff AND HC.Store = sc.Store AND HC.Dept = sc.Dept
                   AND HC.Date = cw.Date)
SELECT cutoff, Store, Dept, scale::DOUBLE AS scale, list(s ORDER BY i) AS "values",
       list(observed ORDER BY i) AS observed
FROM SG GROUP BY cutoff, Store, Dept, scale

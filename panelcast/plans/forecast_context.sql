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
cw AS (SELECT cutoff, (cutoff - (7 * (51 - j))::INTEGER)::DATE AS Date, j FROM cuts, (SELECT unnest(generate_series(0, 51)) AS j) t)
SELECT sc.cutoff, sc.Store, sc.Dept, sc.scale::DOUBLE AS scale, sc.cutoff AS last_date,
       list(coalesce(HC.Weekly_Sales, 0.0) / sc.scale ORDER BY cw.j) AS context
FROM sc JOIN cw ON cw.cutoff = sc.cutoff
LEFT JOIN HC ON HC.cutoff = sc.cutoff AND HC.Store = sc.Store AND HC.Dept = sc.Dept AND HC.Date = cw.Date
GROUP BY sc.cutoff, sc.Store, sc.Dept, sc.scale

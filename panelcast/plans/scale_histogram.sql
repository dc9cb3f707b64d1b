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
v AS (SELECT log10(greatest(avg(Weekly_Sales), 1.0)) AS v FROM H GROUP BY Store, Dept),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS d FROM v),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 51))
SELECT bins.bin, (b.lo + (bins.bin - 1) * b.d)::DOUBLE AS bin_lo,
       (b.lo + bins.bin * b.d)::DOUBLE AS bin_hi,
       (SELECT count(*) FROM v WHERE CASE WHEN b.d = 0 THEN bins.bin = 1
                 ELSE (v.v >= b.lo + (bins.bin - 1) * b.d AND v.v < b.lo + bins.bin * b.d)
                      OR (bins.bin = 50 AND v.v = b.hi) END)::BIGINT AS n_series
FROM bins CROSS JOIN b

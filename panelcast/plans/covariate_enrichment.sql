WITH sw AS (
  SELECT DISTINCT Store, Date,
    CASE WHEN NOT isfinite(Temperature) AND NOT isinf(Temperature) THEN NULL ELSE Temperature END AS Temperature,
    CASE WHEN NOT isfinite(Fuel_Price) AND NOT isinf(Fuel_Price) THEN NULL ELSE Fuel_Price END AS Fuel_Price,
    CASE WHEN NOT isfinite(MarkDown1) AND NOT isinf(MarkDown1) THEN NULL ELSE MarkDown1 END AS MarkDown1,
    CASE WHEN NOT isfinite(MarkDown2) AND NOT isinf(MarkDown2) THEN NULL ELSE MarkDown2 END AS MarkDown2,
    CASE WHEN NOT isfinite(MarkDown3) AND NOT isinf(MarkDown3) THEN NULL ELSE MarkDown3 END AS MarkDown3,
    CASE WHEN NOT isfinite(MarkDown4) AND NOT isinf(MarkDown4) THEN NULL ELSE MarkDown4 END AS MarkDown4,
    CASE WHEN NOT isfinite(MarkDown5) AND NOT isinf(MarkDown5) THEN NULL ELSE MarkDown5 END AS MarkDown5,
    CASE WHEN NOT isfinite(CPI) AND NOT isinf(CPI) THEN NULL ELSE CPI END AS CPI,
    CASE WHEN NOT isfinite(Unemployment) AND NOT isinf(Unemployment) THEN NULL ELSE Unemployment END AS Unemployment
  FROM store_weeks),
cov AS (
  SELECT Store, Date, Temperature, Fuel_Price,
    coalesce(MarkDown1, 0.0) AS MarkDown1, coalesce(MarkDown2, 0.0) AS MarkDown2,
    coalesce(MarkDown3, 0.0) AS MarkDown3, coalesce(MarkDown4, 0.0) AS MarkDown4,
    coalesce(MarkDown5, 0.0) AS MarkDown5,
    coalesce(MarkDown1, 0.0) + coalesce(MarkDown2, 0.0) + coalesce(MarkDown3, 0.0)
      + coalesce(MarkDown4, 0.0) + coalesce(MarkDown5, 0.0) AS md_total,
    (MarkDown1 IS NOT NULL OR MarkDown2 IS NOT NULL OR MarkDown3 IS NOT NULL
      OR MarkDown4 IS NOT NULL OR MarkDown5 IS NOT NULL) AS has_markdown,
    coalesce(last_value(CPI IGNORE NULLS) OVER (PARTITION BY Store ORDER BY Date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(CPI IGNORE NULLS) OVER (PARTITION BY Store ORDER BY Date
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS CPI,
    coalesce(last_value(Unemployment IGNORE NULLS) OVER (PARTITION BY Store ORDER BY Date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(Unemployment IGNORE NULLS) OVER (PARTITION BY Store ORDER BY Date
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS Unemployment
  FROM sw),
c AS (SELECT DISTINCT Store, Dept, Date FROM score_rows)
SELECT c.Store, c.Dept, c.Date, v.Temperature, v.Fuel_Price, v.MarkDown1, v.MarkDown2,
       v.MarkDown3, v.MarkDown4, v.MarkDown5, v.md_total,
       coalesce(v.has_markdown, false) AS has_markdown, v.CPI, v.Unemployment
FROM c LEFT JOIN cov v ON v.Store = c.Store AND v.Date = c.Date

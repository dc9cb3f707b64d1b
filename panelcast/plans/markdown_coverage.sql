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
  FROM store_weeks)
SELECT Date, count(*)::BIGINT AS n_stores,
       count(*) FILTER (WHERE MarkDown1 IS NOT NULL OR MarkDown2 IS NOT NULL OR MarkDown3 IS NOT NULL
                         OR MarkDown4 IS NOT NULL OR MarkDown5 IS NOT NULL)::BIGINT AS n_with_markdown,
       (count(*) FILTER (WHERE MarkDown1 IS NOT NULL OR MarkDown2 IS NOT NULL OR MarkDown3 IS NOT NULL
                         OR MarkDown4 IS NOT NULL OR MarkDown5 IS NOT NULL) / count(*))::DOUBLE AS share
FROM sw GROUP BY Date

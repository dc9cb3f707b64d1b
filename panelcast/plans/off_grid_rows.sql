SELECT Store, Dept, Date,
       CASE WHEN NOT isfinite(Weekly_Sales) AND NOT isinf(Weekly_Sales) THEN NULL ELSE Weekly_Sales END AS Weekly_Sales, loaded_at,
       (Date + (CASE WHEN isodow(Date) = 5 THEN 7 ELSE (12 - isodow(Date)) % 7 END)::INTEGER)::DATE AS friday
FROM weekly_sales WHERE dayofweek(Date) <> 5

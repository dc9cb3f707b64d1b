SELECT Store, Dept, Date, count(*)::BIGINT AS n_rows,
       (count(DISTINCT Weekly_Sales) + max(CASE WHEN Weekly_Sales IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM weekly_sales GROUP BY Store, Dept, Date HAVING count(*) >= 2

WITH c AS (SELECT DISTINCT Store, Dept, Date FROM score_rows)
SELECT c.Store, c.Dept, c.Date,
       (CASE i.Type WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 END)::INTEGER AS Type_code,
       i.Size
FROM c LEFT JOIN store_info i ON i.Store = c.Store

WITH c AS (SELECT DISTINCT Store, Dept, Date FROM score_rows),
i AS (SELECT *, CAST(Store AS VARCHAR) || '_' || CAST(Dept AS VARCHAR) || '_' || strftime(Date, '%Y-%m-%d') AS Id,
             CAST(Store AS VARCHAR) || '_' || CAST(Dept AS VARCHAR) AS unique_id FROM c)
SELECT Store, Dept, Date, Id, unique_id,
       split_part(unique_id, '_', 1)::BIGINT AS store_back,
       split_part(unique_id, '_', 2)::INTEGER AS dept_back
FROM i

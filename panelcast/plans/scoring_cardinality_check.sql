WITH k AS (SELECT Store, Dept, Date, count(*) AS c FROM score_rows GROUP BY ALL)
SELECT coalesce(sum(c), 0)::BIGINT AS n_input, count(*)::BIGINT AS n_keys,
       count(*) FILTER (WHERE c >= 2)::BIGINT AS n_repeated_keys,
       (coalesce(sum(c), 0) - count(*))::BIGINT AS n_extra_rows
FROM k

WITH d AS (SELECT Date FROM weekly_sales UNION SELECT Date FROM score_rows)
SELECT Date, weekofyear(Date)::INTEGER AS week, year(Date)::INTEGER AS year,
       sin(2 * pi() * weekofyear(Date) / 52.0) AS week_sin,
       cos(2 * pi() * weekofyear(Date) / 52.0) AS week_cos,
       floor((Date - DATE '2010-02-05') / 7.0)::INTEGER AS t,
       CASE WHEN Date IN (SELECT Date FROM holiday_weeks) THEN 5.0 ELSE 1.0 END AS holiday_weight
FROM d

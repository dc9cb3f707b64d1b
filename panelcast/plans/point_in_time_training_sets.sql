WITH v AS (SELECT unnest([DATE '2011-11-04', DATE '2012-02-03', DATE '2012-05-04', DATE '2012-08-03']) AS valid_start),
U AS (
  SELECT * FROM weekly_sales
  WHERE (isfinite(Weekly_Sales) OR isinf(Weekly_Sales)) AND dayofweek(Date) = 5)
SELECT valid_start, Store, Dept, Date, Weekly_Sales, IsHoliday
FROM U JOIN v ON Date < valid_start AND (loaded_at AT TIME ZONE 'UTC') < valid_start::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY valid_start, Store, Dept, Date
                           ORDER BY loaded_at DESC, Weekly_Sales DESC) = 1

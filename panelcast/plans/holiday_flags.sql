WITH d AS (SELECT Date FROM weekly_sales UNION SELECT Date FROM score_rows),
f AS (SELECT Date, (Date IN (SELECT Date FROM holiday_weeks WHERE holiday = 'SuperBowl'))::INTEGER AS is_SuperBowl, (Date IN (SELECT Date FROM holiday_weeks WHERE holiday = 'LaborDay'))::INTEGER AS is_LaborDay,
             (Date IN (SELECT Date FROM holiday_weeks WHERE holiday = 'Thanksgiving'))::INTEGER AS is_Thanksgiving, (Date IN (SELECT Date FROM holiday_weeks WHERE holiday = 'Christmas'))::INTEGER AS is_Christmas
      FROM d)
SELECT *, greatest(is_SuperBowl, is_LaborDay, is_Thanksgiving, is_Christmas) AS is_any FROM f

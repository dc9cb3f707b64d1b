WITH d AS (SELECT Date FROM weekly_sales UNION SELECT Date FROM score_rows)
SELECT d.Date, (SELECT greatest(-6, least(6, round_even((d.Date - h.Date) / 7.0, 0)))::INTEGER
        FROM holiday_weeks h WHERE h.holiday = 'Thanksgiving'
        ORDER BY abs(d.Date - h.Date), h.Date LIMIT 1) AS wk_to_thanksgiving,
       (SELECT greatest(-6, least(6, round_even((d.Date - h.Date) / 7.0, 0)))::INTEGER
        FROM holiday_weeks h WHERE h.holiday = 'Christmas'
        ORDER BY abs(d.Date - h.Date), h.Date LIMIT 1) AS wk_to_christmas
FROM d

WITH s AS (
  SELECT Store, Dept, Date,
         CASE WHEN NOT isfinite(Weekly_Sales) AND NOT isinf(Weekly_Sales) THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
         IsHoliday, loaded_at
  FROM weekly_sales),
U AS (SELECT * FROM s WHERE Weekly_Sales IS NOT NULL AND dayofweek(Date) = 5),
H AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, loaded_at FROM U
  QUALIFY row_number() OVER (PARTITION BY Store, Dept, Date
                             ORDER BY loaded_at DESC, Weekly_Sales DESC) = 1),
c AS (SELECT DISTINCT Store, Dept, Date FROM score_rows),
l AS (SELECT max(Date) AS last FROM H),
sr AS (SELECT DISTINCT Store, Dept FROM H),
st AS (SELECT c.*, (floor((c.Date - l.last) / 7.0) - 1)::INTEGER AS step,
              EXISTS (SELECT 1 FROM sr WHERE sr.Store = c.Store AND sr.Dept = c.Dept) AS known, l.last
       FROM c, l)
SELECT st.Store, st.Dept, st.Date, st.step, st.known,
       CASE WHEN st.known AND st.step BETWEEN 0 AND 38 THEN coalesce(H.Weekly_Sales, 0.0) ELSE 0.0 END AS yhat
FROM st LEFT JOIN H ON H.Store = st.Store AND H.Dept = st.Dept
                   AND H.Date = st.last + 7 * (st.step + 1) - 364

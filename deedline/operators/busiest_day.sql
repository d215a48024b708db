-- uses: clean_rows
-- The recording day with the most clean rows (the latest if tied).
, busiest AS (
  SELECT date_recorded AS d FROM clean
  GROUP BY date_recorded ORDER BY count(*) DESC, date_recorded DESC LIMIT 1
)

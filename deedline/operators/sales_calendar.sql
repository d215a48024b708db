-- uses: clean_rows
SELECT CAST(d AS DATE) AS calendar_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week_number,
       rpad(strftime(d, '%A'), 9, ' ') AS day_of_week, rpad(strftime(d, '%B'), 9, ' ') AS month_name
FROM (
  SELECT unnest(generate_series(CAST(date_trunc('year', min(date_recorded)) AS DATE),
                                CAST(date_trunc('year', max(date_recorded)) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE),
                                INTERVAL 1 DAY)) AS d
  FROM clean
)

-- uses: clean_rows
SELECT ingest_seq, date_recorded, fetch_day, CAST(fetch_day - date_recorded AS INTEGER) AS days_late
FROM clean WHERE fetch_day > date_recorded

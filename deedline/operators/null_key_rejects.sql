-- uses: clean_rows
SELECT ingest_seq, fetch_day,
       concat_ws(',',
         CASE WHEN date_recorded IS NULL THEN 'date_recorded' END,
         CASE WHEN town IS NULL THEN 'town' END,
         CASE WHEN address IS NULL THEN 'address' END) AS missing
FROM scanned
WHERE date_recorded IS NULL OR town IS NULL OR address IS NULL

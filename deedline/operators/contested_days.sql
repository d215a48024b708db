-- uses: clean_rows
SELECT property_id, date_recorded, count(*) AS n_rows, max(ingest_seq) AS winner_ingest_seq,
       arg_max(serial_number, ingest_seq) AS winner_serial_number
FROM clean
GROUP BY property_id, date_recorded
HAVING count(*) > 1

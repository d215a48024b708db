-- uses: clean_rows
SELECT ingest_seq, date_recorded, year_repaired FROM typed

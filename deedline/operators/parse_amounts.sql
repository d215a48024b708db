-- uses: clean_rows
SELECT ingest_seq, assessed_value, sale_amount, sales_ratio FROM typed

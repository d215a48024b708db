-- uses: clean_rows
SELECT ingest_seq, kept_ingest_seq,
       assessed_value IS NOT DISTINCT FROM k_assessed
       AND sale_amount IS NOT DISTINCT FROM k_sale
       AND sales_ratio IS NOT DISTINCT FROM k_ratio AS same_values
FROM (
  SELECT ingest_seq, assessed_value, sale_amount, sales_ratio,
         first_value(ingest_seq) OVER w AS kept_ingest_seq,
         first_value(assessed_value) OVER w AS k_assessed,
         first_value(sale_amount) OVER w AS k_sale,
         first_value(sales_ratio) OVER w AS k_ratio
  FROM typed
  WINDOW w AS (PARTITION BY date_recorded, serial_number, town, address ORDER BY ingest_seq)
)
WHERE ingest_seq <> kept_ingest_seq

-- uses: core_tables
SELECT date_recorded, serial_number, property_id, median_sales, avg_sales_ratio FROM fact_table

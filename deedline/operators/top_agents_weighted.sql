-- uses: clean_rows
-- Weights: 1.0 per distinct property and 0.0001 per unit of expected profit.
, per_agent AS (
  SELECT serial_number, count(DISTINCT property_id) AS n_properties,
         CAST(coalesce(sum(CASE WHEN sale_amount IS NOT NULL AND assessed_value IS NOT NULL
                                THEN sale_amount - assessed_value END), 0) AS DECIMAL(38,2)) AS expected_profit
  FROM clean GROUP BY serial_number
),
scored AS (
  SELECT *, 1.0 * n_properties + 0.0001 * CAST(expected_profit AS DOUBLE) AS score FROM per_agent
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, serial_number) AS INTEGER) AS rank, serial_number,
       n_properties, expected_profit, score,
       n_properties / (SELECT count(DISTINCT property_id) FROM clean) AS property_share,
       CAST(expected_profit AS DOUBLE) / (SELECT CAST(sum(expected_profit) AS DOUBLE) FROM per_agent) AS profit_share
FROM scored
ORDER BY score DESC, serial_number
LIMIT 10

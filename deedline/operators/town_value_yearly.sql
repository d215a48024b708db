-- uses: town_values
SELECT town, year, n_sales, avg_sale, avg_assessed, yoy_change FROM yearly_change

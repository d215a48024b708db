-- uses: town_values
SELECT town, month, n_sales, avg_sale, avg_assessed, mom_change FROM monthly_change

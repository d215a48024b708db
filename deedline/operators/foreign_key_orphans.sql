-- uses: core_key_checks
SELECT child_table, child_column, value, n_rows FROM fk

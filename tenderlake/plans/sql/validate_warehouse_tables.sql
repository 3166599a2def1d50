-- uses: build_finance_marts
SELECT table_name, loaded_rows AS row_count, loaded_rows > 0 AS has_rows FROM build_finance_marts

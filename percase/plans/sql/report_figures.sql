-- The report's figures, one row each.
-- uses: annual_report
SELECT acc_year, warehouse, week_start, column_name, figure
FROM (SELECT * EXCLUDE (row_type, raw_status, pto_status, loaded_status) FROM annual_report)
UNPIVOT INCLUDE NULLS (
    figure FOR column_name IN (COLUMNS(* EXCLUDE (acc_year, warehouse, week_start)))
)

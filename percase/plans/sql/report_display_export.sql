-- uses: annual_report, report_figures
WITH headers(column_no, column_name, header) AS (
    VALUES (3, 'all_cases', 'Total Cases'),
           (4, 'cases', 'Sale Cases'),
           (5, 'sales', 'Sales ($)'),
           (6, 'sales_per_case', 'Sales/Case ($)'),
           (7, 'raw_labor_hours', 'Raw Labor Hours'),
           (8, 'cases_per_hr', 'Cases/Hr'),
           (9, 'raw_labor_cost', 'Raw Labor Cost ($)'),
           (10, 'raw_labor_cost_per_case', 'Raw Labor Cost/Case ($)'),
           (11, 'raw_labor_cost_per_case_goal', 'Raw Labor Cost/Case Goal ($)'),
           (12, 'labor_cost_with_pto', 'Labor Cost w/ PTO ($)'),
           (13, 'labor_cost_with_pto_per_case', 'Labor Cost w/ PTO/Case ($)'),
           (14, 'labor_cost_with_pto_per_case_goal', 'Labor Cost w/ PTO/Case Goal ($)'),
           (15, 'loaded_labor_cost', 'Loaded Labor Cost ($)'),
           (16, 'loaded_labor_cost_per_case', 'Loaded Labor Cost/Case ($)'),
           (17, 'loaded_labor_cost_per_case_goal', 'Loaded Labor Cost/Case Goal ($)')
), cells AS (
    SELECT acc_year, warehouse, week_start, column_no, header,
           NULL::VARCHAR AS text_value, figure AS number_value
    FROM report_figures
    JOIN headers USING (column_name)
    UNION ALL
    SELECT acc_year, warehouse, week_start, 1, 'Week Start',
           coalesce(week_start::VARCHAR, 'YTD'), NULL
    FROM annual_report
    UNION ALL
    SELECT acc_year, warehouse, week_start, 2, 'Warehouse', warehouse, NULL FROM annual_report
)
SELECT acc_year, warehouse,
       dense_rank() OVER (PARTITION BY acc_year, warehouse ORDER BY week_start NULLS LAST)::INTEGER
           AS row_no,
       column_no, header, text_value, number_value
FROM cells

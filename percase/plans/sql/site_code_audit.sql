WITH uses(found_in, stored_code) AS (
    SELECT 'sale_lines', warehouse FROM fact_sales JOIN dim_warehouses USING (warehouse_key)
    UNION ALL SELECT 'transfers_sent', from_warehouse FROM transfer_header
    UNION ALL SELECT 'transfers_received', to_warehouse FROM transfer_header
    UNION ALL SELECT 'clock_files', warehouse FROM time_exports
    UNION ALL SELECT 'warehouses', warehouse FROM dim_warehouses
), spellings AS (
    SELECT found_in, stored_code,
           nullif(upper(regexp_replace(stored_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
               AS warehouse,
           count(*) AS row_count
    FROM uses
    GROUP BY ALL
)
SELECT found_in, stored_code, warehouse,
       CASE WHEN warehouse IS NULL THEN 'blank'
            WHEN warehouse IN (SELECT warehouse FROM spellings WHERE found_in = 'warehouses')
                THEN if(stored_code = warehouse, 'ok', 'misspelled')
            ELSE 'unknown' END AS finding,
       row_count,
       coalesce(
           found_in IN ('sale_lines', 'transfers_sent') AND stored_code <> warehouse
               AND warehouse IN ('SP', 'JA', 'ML', 'LX', 'WA'),
           false
       ) AS dropped
FROM spellings
WHERE found_in <> 'warehouses'

-- Lines of every week and site, with normalized site codes.
-- uses: finite_sales
WITH sites AS (
    SELECT warehouse_key,
           upper(regexp_replace(warehouse, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS warehouse
    FROM dim_warehouses
)
SELECT *
FROM finite_sales
JOIN dim_time USING (time_key)
JOIN sites USING (warehouse_key)
WHERE warehouse NOT IN ('', 'TOTAL')

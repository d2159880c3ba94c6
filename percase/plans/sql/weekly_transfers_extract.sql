-- uses: outbound_lines, fiscal_weeks_extract
WITH weeks AS (
    SELECT DISTINCT week_start
    FROM dim_time
    WHERE cal_date BETWEEN DATE '2024-12-29' AND DATE '2027-01-16'
)
SELECT acc_year, week_start,
       coalesce(sum(quantity) FILTER (warehouse = 'SP'), 0) AS weekly_receive_quantity_ha,
       coalesce(sum(quantity) FILTER (warehouse = 'JA'), 0) AS weekly_receive_quantity_ja,
       coalesce(sum(quantity) FILTER (warehouse = 'ML'), 0) AS weekly_receive_quantity_ml,
       coalesce(sum(quantity) FILTER (warehouse = 'LX'), 0) AS weekly_receive_quantity_lx,
       coalesce(sum(quantity) FILTER (warehouse = 'WA'), 0) AS weekly_receive_quantity_wa
FROM weeks
LEFT JOIN outbound_lines USING (week_start)
LEFT JOIN fiscal_weeks_extract USING (week_start)
GROUP BY ALL

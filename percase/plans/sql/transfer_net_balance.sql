-- uses: lane_lines, ship_days
WITH ends AS (
    SELECT ship_date, from_warehouse AS warehouse, quantity AS sent, 0 AS received FROM lane_lines
    UNION ALL SELECT ship_date, to_warehouse, 0, quantity FROM lane_lines
), weeks AS (
    SELECT week_start, warehouse,
           coalesce(sum(sent), 0) AS sent_cases, coalesce(sum(received), 0) AS received_cases,
           sent_cases - received_cases AS net_cases
    FROM ends
    JOIN ship_days USING (ship_date)
    GROUP BY week_start, warehouse
)
SELECT *, sum(net_cases) OVER (PARTITION BY warehouse ORDER BY week_start) AS running_net_cases
FROM weeks

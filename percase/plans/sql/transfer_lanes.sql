-- uses: lane_lines
SELECT from_warehouse, to_warehouse, count(DISTINCT reference_number) AS shipment_count,
       count(*) AS line_count, coalesce(sum(quantity), 0) AS transfer_cases
FROM lane_lines
GROUP BY ALL

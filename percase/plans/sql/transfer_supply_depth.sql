-- uses: transfer_lanes
WITH RECURSIVE edges AS (
    SELECT from_warehouse, to_warehouse FROM transfer_lanes WHERE transfer_cases > 0
), hubs AS (
    SELECT unnest(['SP', 'ML', 'JA', 'WA', 'LX']) AS warehouse
), sites AS (
    SELECT warehouse FROM hubs UNION SELECT unnest([from_warehouse, to_warehouse]) FROM edges
), walks(warehouse, hops, hub) AS (
    SELECT warehouse, 0, warehouse FROM hubs
    UNION
    SELECT to_warehouse, hops + 1, hub
    FROM walks
    JOIN edges ON from_warehouse = warehouse
    WHERE hops < (SELECT count(*) FROM sites)
)
SELECT warehouse, min(hops) AS hop_count, first(hub ORDER BY hops, hub) AS nearest_hub
FROM sites
LEFT JOIN walks USING (warehouse)
GROUP BY warehouse

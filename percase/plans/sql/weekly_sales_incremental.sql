-- uses: network_lines, site_week_sums
WITH batches AS (
    SELECT week_start, warehouse,
           CASE WHEN loaded_at < TIMESTAMP '2026-12-30' THEN 1
                WHEN loaded_at < TIMESTAMP '2027-01-13' THEN 2
                ELSE 3 END AS batch
    FROM network_lines
)
SELECT site_week_sums.*, min(batch) AS first_batch, max(batch) AS last_batch
FROM site_week_sums
JOIN batches USING (week_start, warehouse)
GROUP BY ALL

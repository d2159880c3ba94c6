-- uses: network_lines
WITH lines AS (
    SELECT *, date_trunc('quarter', loaded_at)::DATE AS loaded_in FROM network_lines
), latest_sales AS (
    SELECT loaded_in, max(cal_date) AS latest_sale FROM lines GROUP BY ALL
), closings AS (
    SELECT week_start, min(loaded_in) AS closed_in
    FROM (SELECT DISTINCT week_start FROM lines)
    JOIN latest_sales ON week_start + 7 <= latest_sale
    GROUP BY ALL
)
SELECT week_start, warehouse, greatest(loaded_in, closed_in) AS batch_start,
       if(loaded_in <= closed_in, 'close', 'correction') AS entry_kind, count(*) AS line_count,
       round(coalesce(sum(net_sales), 0), 2) AS sales, coalesce(sum(shipped_cases), 0) AS cases
FROM lines
JOIN closings USING (week_start)
GROUP BY ALL

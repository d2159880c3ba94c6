-- uses: network_lines
SELECT week_start, warehouse,
       count(*) FILTER (on_time) AS on_time_lines,
       coalesce(sum(shipped_cases) FILTER (on_time), 0) AS on_time_cases,
       count(*) FILTER (NOT on_time) AS late_lines,
       coalesce(sum(shipped_cases) FILTER (NOT on_time), 0) AS late_cases
FROM (SELECT *, loaded_at < week_start + INTERVAL 10 DAYS AS on_time FROM network_lines)
GROUP BY ALL

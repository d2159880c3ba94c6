-- uses: goals_load
WITH dated AS (
    SELECT *, try_cast(period_label AS DATE) AS valid_from
    FROM goals_load
    WHERE period_kind = 'date'
), anchors AS (
    SELECT DISTINCT valid_from,
           (date_trunc('month', valid_from) + INTERVAL 2 MONTH)::DATE AS limit_day
    FROM dated
), periods AS (
    SELECT valid_from,
           coalesce(
               lead(valid_from) OVER (ORDER BY valid_from),
               limit_day + (7 - isodow(limit_day))::INTEGER
           ) AS valid_to
    FROM anchors
)
SELECT unnest(range(valid_from, valid_to, INTERVAL 7 DAY))::DATE AS week_start,
       warehouse, valid_from, valid_to, COLUMNS('_goal$')
FROM dated
JOIN periods USING (valid_from)

-- uses: finite_transfers
WITH lines AS (
    SELECT reference_number, count(*) AS lines, sum(quantity) AS quantity
    FROM finite_transfers
    GROUP BY reference_number
)
SELECT reference_number,
       CASE WHEN h.reference_number IS NULL THEN 'no_header'
            WHEN l.reference_number IS NULL THEN 'no_lines'
            ELSE 'matched' END AS match_state,
       ship_date, from_warehouse, to_warehouse,
       coalesce(l.lines, 0) AS line_count, coalesce(quantity, 0) AS transfer_cases
FROM transfer_header h
FULL JOIN lines l USING (reference_number)

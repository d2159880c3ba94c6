-- Transfer lines between two different sites, with normalized codes.
-- uses: finite_transfers
WITH headers AS (
    SELECT reference_number, ship_date,
           nullif(upper(regexp_replace(COLUMNS('_warehouse$'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
    FROM transfer_header
)
SELECT *
FROM finite_transfers
JOIN headers USING (reference_number)
WHERE from_warehouse <> to_warehouse

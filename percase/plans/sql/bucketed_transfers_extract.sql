-- uses: weekly_transfers_extract
SELECT * FROM weekly_transfers_extract

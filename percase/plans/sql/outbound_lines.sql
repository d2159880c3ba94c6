-- The transfer lines that the report credits to their sender.
-- uses: finite_transfers, ship_days
SELECT cal_date, week_start, from_warehouse AS warehouse, quantity
FROM finite_transfers
JOIN transfer_header USING (reference_number)
JOIN product_master USING (product)
JOIN ship_days USING (ship_date)
WHERE from_warehouse IN ('SP', 'JA', 'ML', 'LX', 'WA')
  AND to_warehouse <> from_warehouse
  AND rtrim(commodity, ' ') NOT IN ('SUPPLIES/SEL', 'SUPPLY', 'GMP', 'HERBS')
  AND product_class <> 'OG'
  AND cal_date BETWEEN DATE '2024-12-29' AND DATE '2027-01-16'

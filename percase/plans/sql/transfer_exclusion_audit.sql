-- uses: finite_transfers, ship_days
SELECT from_warehouse,
       CASE WHEN h.reference_number IS NULL THEN 'no_header'
            WHEN p.product IS NULL THEN 'no_product'
            WHEN cal_date IS NULL THEN 'bad_date'
            WHEN cal_date NOT BETWEEN DATE '2024-12-29' AND DATE '2027-01-16' THEN 'outside_window'
            WHEN coalesce(from_warehouse, '') NOT IN ('SP', 'JA', 'ML', 'LX', 'WA')
                THEN 'other_site'
            WHEN coalesce(to_warehouse = from_warehouse, true) THEN 'not_outbound'
            WHEN coalesce(rtrim(commodity, ' ') IN ('SUPPLIES/SEL', 'SUPPLY', 'GMP', 'HERBS'), true)
                THEN 'excluded_commodity'
            WHEN coalesce(product_class = 'OG', true) THEN 'excluded_class'
            ELSE 'reported' END AS outcome,
       count(*) AS line_count,
       coalesce(sum(quantity), 0) AS transfer_cases
FROM finite_transfers d
LEFT JOIN transfer_header h ON h.reference_number = d.reference_number
LEFT JOIN product_master p ON p.product = d.product
LEFT JOIN ship_days USING (ship_date)
GROUP BY ALL

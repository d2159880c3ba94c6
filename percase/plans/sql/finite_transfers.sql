-- Transfer lines with NaN and the infinities as null.
SELECT reference_number, product,
       CASE WHEN isfinite(receive_quantity) THEN receive_quantity END AS quantity
FROM transfer_detail

-- Sale lines with NaN and the infinities as null.
SELECT * REPLACE (
    CASE WHEN isfinite(net_sales) THEN net_sales END AS net_sales,
    CASE WHEN isfinite(shipped_cases) THEN shipped_cases END AS shipped_cases,
    CASE WHEN isfinite(case_ship_weight) THEN case_ship_weight END AS case_ship_weight
)
FROM fact_sales

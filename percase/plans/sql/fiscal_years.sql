-- The configured fiscal years. The last one is taken to have 366 days.
SELECT *
FROM (
    VALUES (2025, DATE '2024-12-29', DATE '2025-12-28'),
           (2026, DATE '2025-12-28', DATE '2026-12-27'),
           (2027, DATE '2026-12-27', DATE '2026-12-27' + 366)
) years(acc_year, first_day, next_first_day)

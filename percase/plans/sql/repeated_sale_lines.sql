-- uses: finite_sales
SELECT *, shipped_cases * (copies - 1) AS extra_cases
FROM (SELECT *, count(*) AS copies FROM finite_sales GROUP BY ALL)
WHERE copies > 1

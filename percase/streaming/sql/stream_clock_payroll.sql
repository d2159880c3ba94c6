-- uses: clock_weeks
SELECT * FROM clock_weeks

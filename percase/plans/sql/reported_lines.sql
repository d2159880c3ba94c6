-- The lines that the weekly report counts.
-- uses: main_site_lines
SELECT * FROM main_site_lines WHERE week_start <= DATE '2027-01-10'

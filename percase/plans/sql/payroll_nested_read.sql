-- uses: payroll_entries
SELECT * EXCLUDE (layout, saved_at) FROM payroll_entries WHERE layout = 'nested'

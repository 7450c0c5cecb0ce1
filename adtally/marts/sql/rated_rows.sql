-- uses: allocated_rows, monthly_format_rates
SELECT a.*, r.* EXCLUDE (billing_format, month, measure)
FROM allocated_rows a
JOIN monthly_format_rates r
  ON a.billing_format IS NOT DISTINCT FROM r.billing_format
 AND a.month IS NOT DISTINCT FROM r.month
 AND a.measure IS NOT DISTINCT FROM r.measure

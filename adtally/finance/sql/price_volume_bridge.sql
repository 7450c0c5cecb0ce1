-- uses: monthly_format_rates
SELECT later.billing_format, later.measure, later.month,
       earlier.month_gross AS previous_gross,
       (later.month_paying_units - earlier.month_paying_units) * earlier.unit_price AS volume_effect,
       if(abs(later.unit_price - earlier.unit_price) <= 1e-9 * abs(earlier.unit_price), 0,
          (later.unit_price - earlier.unit_price) * later.month_paying_units) AS price_effect,
       later.month_gross AS gross
FROM monthly_format_rates later
JOIN monthly_format_rates earlier
  ON earlier.billing_format IS NOT DISTINCT FROM later.billing_format
 AND earlier.measure IS NOT DISTINCT FROM later.measure
 AND earlier.month = later.month - INTERVAL 1 MONTH
WHERE later.unit_price IS NOT NULL AND earlier.unit_price IS NOT NULL

-- uses: allocated_rows, monthly_format_rates
WITH unbilled AS (
    SELECT flight_id, billing_format, month, measure, sum(billable_units)::BIGINT AS billable_units
    FROM allocated_rows
    WHERE campaign_gross IS NULL AND is_paid = 1 AND NOT is_open
    GROUP BY 1, 2, 3, 4
)
SELECT DISTINCT ON (u.flight_id, u.billing_format, u.month, u.measure)
       u.*, r.month AS price_month, unit_price, billable_units * unit_price AS estimated_gross
FROM unbilled u
LEFT JOIN monthly_format_rates r
       ON r.billing_format IS NOT DISTINCT FROM u.billing_format
      AND r.measure IS NOT DISTINCT FROM u.measure
      AND r.month <= u.month
      AND r.unit_price IS NOT NULL
ORDER BY r.month DESC

-- uses: billed_rows, invoice_reconciliation
WITH apps AS (
    SELECT flight_id, billing_format, month, app_name, campaign_gross, sum(billable_units) AS units
    FROM billed_rows
    JOIN invoice_reconciliation USING (flight_id, billing_format, month)
    WHERE status = 'allocated' AND campaign_gross IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    HAVING units > 0
), shares AS (
    SELECT *, abs(campaign_gross * 100)::HUGEINT AS cents,
           cents * units // sum(units) OVER campaign AS whole,
           cents * units % sum(units) OVER campaign AS remainder
    FROM apps
    WINDOW campaign AS (PARTITION BY flight_id, billing_format, month)
), settled AS (
    SELECT *, row_number() OVER (campaign ORDER BY remainder DESC, app_name)
              <= cents - sum(whole) OVER campaign AS extra
    FROM shares
    WINDOW campaign AS (PARTITION BY flight_id, billing_format, month)
)
SELECT flight_id, billing_format, month, app_name, units::BIGINT AS units,
       ((sign(campaign_gross) * (whole + extra::INTEGER))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS gross
FROM settled

-- uses: rated_rows
WITH campaigns AS (
    SELECT month, format, flight_id, sum(billable_units) AS units, sum(gross_actual) AS gross
    FROM rated_rows
    WHERE gross_actual IS NOT NULL AND is_paid = 1
    GROUP BY 1, 2, 3
), known AS (
    SELECT DISTINCT ON (scored.month, scored.format) scored.month, scored.format, unit_price AS prior_price
    FROM (SELECT DISTINCT month, format FROM campaigns) scored
    JOIN rated_rows past ON past.format = scored.format AND past.date < scored.month AND unit_price IS NOT NULL
    ORDER BY date DESC, billing_format DESC NULLS LAST, measure DESC NULLS LAST
)
SELECT month, format, sum(units)::BIGINT AS billable_units, sum(gross) AS actual_gross, prior_price,
       prior_price * sum(units) AS forecast_gross,
       prior_price * sum(units) / nullif(sum(gross), 0) AS forecast_ratio,
       sum(abs(prior_price * units - gross)) AS absolute_error
FROM campaigns
LEFT JOIN known USING (month, format)
GROUP BY month, format, prior_price

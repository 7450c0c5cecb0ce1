-- uses: billed_rows
SELECT flight_id, billing_format, month, count(*) AS delivery_rows, sum(billable_units)::BIGINT AS campaign_units
FROM billed_rows
GROUP BY 1, 2, 3

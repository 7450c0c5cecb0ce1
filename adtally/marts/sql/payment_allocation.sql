-- uses: allocated_rows
SELECT id, date, month, flight_id, billing_format, format, measure, billable_units, campaign_units,
       campaign_gross, campaign_net, campaign_seller, gross_actual, seller_actual, revenue_actual,
       developer_actual, paying_units
FROM allocated_rows

SELECT id_im AS flight_id, number1 AS billing_format, date_trunc('month', period1)::DATE AS month,
       count(*) AS invoice_lines,
       sum(amount)::DECIMAL(28, 2) AS campaign_gross,
       sum(gross_revenue)::DECIMAL(28, 2) AS campaign_net,
       sum(amount::DECIMAL(28, 2) - gross_revenue)::DECIMAL(28, 2) AS campaign_seller
FROM payment
GROUP BY 1, 2, 3

-- uses: labelled_rows, campaign_delivery, campaign_invoices, payment_cutoffs
WITH weighted AS (
    SELECT labelled_rows.*, campaign_units, campaign_gross, campaign_net, campaign_seller,
           billable_units / nullif(campaign_units, 0) AS weight,
           date > (SELECT settlement_cutoff FROM payment_cutoffs) AS is_open
    FROM labelled_rows
    LEFT JOIN campaign_delivery USING (flight_id, billing_format, month)
    LEFT JOIN campaign_invoices USING (flight_id, billing_format, month)
)
SELECT *,
       campaign_gross::DOUBLE * weight AS gross_actual,
       campaign_seller::DOUBLE * weight AS seller_actual,
       campaign_net::DOUBLE * weight * platform_share AS revenue_actual,
       campaign_net::DOUBLE * weight * (1 - platform_share) AS developer_actual,
       CASE WHEN gross_actual IS NOT NULL OR is_open THEN billable_units WHEN NOT is_open THEN 0 END AS paying_units
FROM weighted

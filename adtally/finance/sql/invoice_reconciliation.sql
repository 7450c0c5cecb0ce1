-- uses: campaign_delivery, campaign_invoices
WITH compared AS (
    SELECT ifnull(d.flight_id, i.flight_id) AS flight_id,
           ifnull(d.billing_format, i.billing_format) AS billing_format,
           ifnull(d.month, i.month) AS month,
           ifnull(delivery_rows, 0) AS delivery_rows, ifnull(invoice_lines, 0) AS invoice_lines,
           campaign_units, campaign_gross, campaign_net, campaign_seller
    FROM campaign_delivery d
    FULL JOIN campaign_invoices i
           ON d.flight_id IS NOT DISTINCT FROM i.flight_id
          AND d.billing_format IS NOT DISTINCT FROM i.billing_format
          AND d.month IS NOT DISTINCT FROM i.month
)
SELECT *,
       CASE WHEN flight_id IS NULL OR billing_format IS NULL OR month IS NULL THEN 'incomplete_key'
            WHEN delivery_rows = 0 THEN 'no_delivery'
            WHEN invoice_lines = 0 THEN 'not_invoiced'
            WHEN campaign_units IS NULL OR campaign_units = 0 THEN 'no_units'
            ELSE 'allocated'
       END AS status
FROM compared

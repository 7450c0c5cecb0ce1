-- uses: invoice_reconciliation
WITH priced AS (
    SELECT flight_id, billing_format, month, campaign_gross::DOUBLE / campaign_units AS unit_price
    FROM invoice_reconciliation
    WHERE status = 'allocated' AND campaign_units > 0 AND campaign_gross > 0
), compared AS (
    SELECT *, count(*) OVER others AS peers, median(unit_price) OVER others AS median_price
    FROM priced
    WINDOW others AS (PARTITION BY billing_format, month)
)
SELECT *, unit_price / median_price AS price_ratio,
       CASE WHEN peers < 5 THEN 'few_peers'
            WHEN price_ratio > 4 THEN 'high'
            WHEN price_ratio < 0.25 THEN 'low'
            ELSE 'usual'
       END AS verdict
FROM compared

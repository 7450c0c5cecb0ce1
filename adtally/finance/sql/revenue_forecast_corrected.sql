-- uses: allocated_rows
WITH latest AS (
    SELECT DISTINCT ON (billing_format, measure) billing_format, measure, month AS rate_month,
           fsum(gross_actual) / nullif(sum(paying_units), 0) AS unit_price,
           fsum(seller_actual) / fsum(gross_actual) AS seller_share
    FROM allocated_rows
    GROUP BY 1, 2, 3
    HAVING unit_price <> 0
    ORDER BY rate_month DESC
), valued AS (
    SELECT a.*, rate_month, unit_price, seller_share, is_paid * billable_units * unit_price AS gross
    FROM allocated_rows a
    LEFT JOIN latest
           ON latest.billing_format IS NOT DISTINCT FROM a.billing_format
          AND latest.measure IS NOT DISTINCT FROM a.measure
    WHERE is_open
)
SELECT month, flight_id, billing_format, measure, rate_month, unit_price, seller_share,
       sum(gross) AS gross_forecast,
       sum(gross * seller_share) AS seller_forecast,
       sum(gross * (1 - seller_share) * platform_share) AS revenue_forecast,
       sum(gross * (1 - seller_share) * (1 - platform_share)) AS developer_forecast
FROM valued
GROUP BY 1, 2, 3, 4, 5, 6, 7

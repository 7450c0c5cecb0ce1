-- uses: priced_rows
WITH own_measure AS (
    SELECT *, fsum(seller_actual) OVER rate / nullif(month_gross, 0) AS own_share
    FROM priced_rows
    WINDOW rate AS (PARTITION BY billing_format, month, measure)
), latest AS (
    SELECT DISTINCT ON (format) format, own_share
    FROM own_measure
    WHERE own_share IS NOT NULL
    ORDER BY date DESC, billing_format DESC NULLS LAST, measure DESC NULLS LAST
), totals AS (
    SELECT month, format,
           sum(revenue_blended) AS revenue_blended,
           sum(ifnull(revenue_actual, gross_forecast * (1 - own_share) * platform_share)) AS revenue_corrected,
           sum(developer_blended) AS developer_blended,
           sum(ifnull(developer_actual, gross_forecast * (1 - own_share) * (1 - platform_share)))
               AS developer_corrected,
           sum(seller_blended) AS seller_blended,
           sum(ifnull(seller_actual, gross_forecast * own_share)) AS seller_corrected
    FROM priced_rows
    LEFT JOIN latest USING (format)
    GROUP BY 1, 2
)
SELECT *, revenue_corrected / nullif(revenue_blended, 0) AS revenue_ratio
FROM totals

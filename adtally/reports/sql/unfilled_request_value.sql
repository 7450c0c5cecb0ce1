-- uses: traffic_mart, revenue_mart
WITH traffic AS (
    SELECT date_trunc('month', date)::DATE AS month, format, model,
           ifnull(sum(requests), 0)::BIGINT AS requests, ifnull(sum(impressions), 0)::BIGINT AS impressions
    FROM traffic_mart
    WHERE date IS NOT NULL
    GROUP BY 1, 2, 3
), money AS (
    SELECT month, format, model, sum(gross_blended) AS gross_blended,
           1000 * sum(gross_blended) / nullif(sum(impressions), 0) AS cpm
    FROM revenue_mart
    GROUP BY 1, 2, 3
)
SELECT traffic.*, greatest(requests - impressions, 0) AS unfilled, gross_blended, cpm,
       1000 * gross_blended / nullif(requests, 0) AS gross_per_1000_requests,
       unfilled * cpm / 1000 AS unfilled_value
FROM traffic
LEFT JOIN money USING (month, format, model)

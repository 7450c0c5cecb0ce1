-- uses: traffic_by_period, revenue_by_period, impression_frequency
WITH counts AS (
    SELECT grain, period_start, model, sum(requests)::BIGINT AS requests, sum(clicks)::BIGINT AS clicks
    FROM traffic_by_period
    GROUP BY 1, 2, 3
), money AS (
    SELECT grain, period_start, model, sum(gross_blended) AS gross_blended, sum(revenue_blended) AS revenue_blended,
           1000 * sum(gross_blended) / nullif(sum(impressions), 0) AS cpm
    FROM revenue_by_period
    GROUP BY 1, 2, 3
)
SELECT grain, period_start, model, requests, impressions, clicks,
       clicks / nullif(impressions, 0) AS ctr,
       impressions / nullif(requests, 0) AS fill_rate,
       frequency, gross_blended, revenue_blended, cpm
FROM impression_frequency
JOIN counts USING (grain, period_start, model)
LEFT JOIN money USING (grain, period_start, model)

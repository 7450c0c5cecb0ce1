-- uses: traffic_by_period
SELECT grain, period_start, format, model,
       sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks,
       sum(clicks) / nullif(sum(impressions), 0) AS ctr
FROM traffic_by_period
GROUP BY 1, 2, 3, 4

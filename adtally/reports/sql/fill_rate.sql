-- uses: traffic_by_period
SELECT grain, period_start, format_group, format, channel,
       sum(requests)::BIGINT AS requests,
       sum(impressions)::BIGINT AS impressions,
       sum(impressions) / nullif(sum(requests), 0) AS fill_rate
FROM traffic_by_period
GROUP BY 1, 2, 3, 4, 5

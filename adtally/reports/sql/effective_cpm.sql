-- uses: revenue_by_period
SELECT grain, period_start, format, channel,
       sum(impressions)::BIGINT AS impressions,
       sum(gross_blended) AS gross_blended,
       1000 * sum(gross_blended) / nullif(sum(impressions), 0) AS cpm
FROM revenue_by_period
GROUP BY 1, 2, 3, 4

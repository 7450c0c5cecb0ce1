-- uses: revenue_mart
SELECT month, format_group, format, model, channel,
       grouping(format_group, format, model, channel)::INTEGER AS totalled,
       sum(impressions)::BIGINT AS impressions,
       count(DISTINCT flight_id) AS campaigns,
       sum(gross_blended) AS gross_blended,
       sum(revenue_blended) AS revenue_blended
FROM revenue_mart
WHERE month IS NOT NULL
GROUP BY month, CUBE (format_group, format, model, channel)

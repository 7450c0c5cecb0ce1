-- uses: revenue_mart
WITH life AS (
    SELECT flight_id,
           first(campaign ORDER BY date DESC NULLS LAST, campaign DESC) FILTER (campaign IS NOT NULL) AS campaign,
           min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT date) AS active_days, count(DISTINCT app_id) AS apps,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(gross_blended) AS gross_blended, sum(seller_blended) AS seller_blended
    FROM revenue_mart
    WHERE flight_id IS NOT NULL
    GROUP BY 1
)
SELECT *,
       clicks / nullif(impressions, 0) AS ctr,
       1000 * gross_blended / nullif(impressions, 0) AS cpm,
       gross_blended / nullif(clicks, 0) AS cost_per_click
FROM life

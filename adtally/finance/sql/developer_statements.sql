-- uses: revenue_mart
WITH monthly AS (
    SELECT month, app_id, space_id,
           ifnull(sum(impressions), 0)::BIGINT AS impressions,
           ifnull(sum(developer_actual), 0) AS settled,
           ifnull(sum(developer_forecast) FILTER (developer_actual IS NULL), 0) AS pending
    FROM revenue_mart
    WHERE month IS NOT NULL AND platform_share < 1
    GROUP BY 1, 2, 3
)
SELECT *, sum(settled) OVER (PARTITION BY app_id, space_id ORDER BY month) AS settled_to_date
FROM monthly

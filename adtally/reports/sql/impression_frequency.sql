-- uses: traffic_by_period
WITH shown AS (
    SELECT grain, period_start, model, sum(impressions)::BIGINT AS impressions
    FROM traffic_by_period
    WHERE date IS NOT NULL
    GROUP BY 1, 2, 3
), counted AS (
    SELECT *, CASE metric WHEN 'dau' THEN 'day' WHEN 'wau' THEN 'week' WHEN 'mau' THEN 'month' END AS grain,
           date_trunc(grain, server_received_date)::DATE AS period_start
    FROM xau_b2b2c
    WHERE active_users IS NOT NULL
), latest AS (
    SELECT DISTINCT ON (grain, period_start, model) grain, period_start, model, active_users
    FROM counted
    ORDER BY server_received_date DESC, active_users DESC
)
SELECT shown.*, active_users, impressions / nullif(active_users, 0) AS frequency
FROM shown
LEFT JOIN latest USING (grain, period_start, model)

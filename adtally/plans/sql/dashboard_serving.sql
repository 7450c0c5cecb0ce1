-- uses: traffic_mart, revenue_mart, impression_frequency
WITH mart_rows AS (
    SELECT true AS is_traffic, date, format, format_group, model, channel, app_id AS app, requests, impressions, clicks
    FROM traffic_mart
    UNION ALL BY NAME
    SELECT false AS is_traffic, date, format, format_group, model, channel, app_name AS app,
           impressions AS priced_impressions, gross_blended, revenue_blended
    FROM revenue_mart
), aged AS (
    SELECT *, (SELECT max(date) FROM traffic_mart) - date AS age FROM mart_rows
), kept AS (
    SELECT 'rewarded' AS request, 'day' AS grain, model AS label, * FROM aged
    WHERE age < 7 AND format = 'Rewarded Video'
    UNION ALL
    SELECT 'partner', 'week', format, * FROM aged
    WHERE age < 90 AND channel = 'b2b2c' AND format_group IN ('Video', 'Display')
    UNION ALL
    SELECT 'apps', 'week', app, * FROM aged WHERE age < 30 AND model = 'Model X'
    UNION ALL
    SELECT 'own_screens', 'month', model, * FROM aged WHERE date IS NOT NULL AND app = 'no data'
), totals AS (
    SELECT request, grain, date_trunc(grain, date)::DATE AS period_start, label,
           sum(requests)::BIGINT AS requests, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(gross_blended) AS gross_blended, sum(revenue_blended) AS revenue_blended,
           1000 * sum(gross_blended) / nullif(sum(priced_impressions), 0) AS cpm
    FROM kept
    GROUP BY 1, 2, 3, 4
    HAVING bool_or(is_traffic)
)
SELECT request, period_start, label, requests, impressions, clicks,
       clicks / nullif(impressions, 0) AS ctr,
       impressions / nullif(requests, 0) AS fill_rate,
       if(request IN ('rewarded', 'own_screens'), impressions / nullif(active_users, 0), NULL) AS frequency,
       gross_blended, revenue_blended, cpm
FROM totals
LEFT JOIN (SELECT grain, period_start, model AS label, active_users FROM impression_frequency)
    USING (grain, period_start, label)

-- uses: revenue_mart
SELECT date_trunc('week', date)::DATE AS week_start, format, app_name, sum(impressions)::BIGINT AS impressions,
       sum(revenue_actual) AS revenue_actual, sum(revenue_forecast) AS revenue_forecast,
       sum(revenue_blended) AS revenue_blended, sum(developer_blended) AS developer_blended
FROM revenue_mart
WHERE format IN ('Rewarded Video', 'Fullscreen(COM)')
  AND channel = 'b2c'
  AND (SELECT max(date) FROM revenue_mart) - date < 90
GROUP BY 1, 2, 3

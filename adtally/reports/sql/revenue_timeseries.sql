-- uses: revenue_by_period
SELECT grain, period_start,
       sum(gross_actual) AS gross_actual, sum(revenue_actual) AS revenue_actual,
       sum(developer_actual) AS developer_actual, sum(seller_actual) AS seller_actual,
       sum(gross_forecast) AS gross_forecast, sum(revenue_forecast) AS revenue_forecast,
       sum(developer_forecast) AS developer_forecast, sum(seller_forecast) AS seller_forecast,
       sum(gross_blended) AS gross_blended, sum(revenue_blended) AS revenue_blended,
       sum(developer_blended) AS developer_blended, sum(seller_blended) AS seller_blended
FROM revenue_by_period
GROUP BY 1, 2

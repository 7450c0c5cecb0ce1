-- uses: traffic_mart, periods
SELECT grain, period_start, traffic_mart.*
FROM traffic_mart
JOIN periods ON periods.date IS NOT DISTINCT FROM traffic_mart.date

-- uses: revenue_mart, periods
SELECT grain, period_start, revenue_mart.*
FROM revenue_mart
JOIN periods ON periods.date IS NOT DISTINCT FROM revenue_mart.date

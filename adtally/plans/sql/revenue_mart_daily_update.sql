-- uses: revenue_mart, payment_cutoffs
WITH arrivals AS (
    SELECT date_trunc('month', date)::DATE AS month, load_date FROM impressions_report
    UNION ALL
    SELECT date_trunc('month', period1)::DATE, load_date FROM payment
), months AS (
    SELECT month, max(max(load_date)) OVER () - max(load_date) < 7 AS has_new_rows FROM arrivals GROUP BY 1
), old_cutoff AS (
    SELECT month_end FROM payment
    WHERE load_date <= (SELECT max(load_date) - 7 FROM arrivals)
    ORDER BY end_date DESC NULLS FIRST, month_end DESC NULLS LAST
    LIMIT 1
)
SELECT revenue_mart.*,
       has_new_rows OR months.month IS NOT NULL AND (
           ifnull(last_day(months.month) > (SELECT month_end FROM old_cutoff), true)
           OR ifnull(last_day(months.month) > (SELECT forecast_cutoff FROM payment_cutoffs), true)
       ) AS refreshed
FROM revenue_mart
JOIN months ON months.month IS NOT DISTINCT FROM revenue_mart.month

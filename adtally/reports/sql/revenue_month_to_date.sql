-- uses: revenue_mart
WITH daily AS (
    SELECT format, date, sum(revenue_blended) AS revenue FROM revenue_mart WHERE date IS NOT NULL GROUP BY 1, 2
), calendar AS (
    SELECT format, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT format, min(date) OVER () AS first_day, max(date) OVER () AS last_day FROM daily)
), running AS (
    SELECT format, date, ifnull(daily.revenue, 0) AS revenue,
           sum(ifnull(daily.revenue, 0)) OVER (PARTITION BY format, date_trunc('month', date) ORDER BY date)
               AS month_to_date
    FROM calendar
    LEFT JOIN daily USING (format, date)
)
SELECT running.*, earlier.month_to_date AS previous_month_to_date
FROM running
LEFT JOIN running earlier ON earlier.format = running.format AND earlier.date = running.date - INTERVAL 1 MONTH

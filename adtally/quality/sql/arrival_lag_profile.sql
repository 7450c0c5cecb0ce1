WITH arrivals (table_name, day, load_date) AS (
    SELECT 'requests_report', date, load_date FROM requests_report
    UNION ALL SELECT 'impressions_report', date, load_date FROM impressions_report
    UNION ALL SELECT 'payment', month_end, load_date FROM payment
), months AS (
    SELECT table_name, date_trunc('month', day)::DATE AS month, count(*) AS row_count,
           list_sort(list((load_date - day)::INTEGER)) AS lags
    FROM arrivals
    WHERE day IS NOT NULL
    GROUP BY 1, 2
)
SELECT table_name, month, row_count,
       lags[(50 * row_count + 99) // 100] AS lag_p50,
       lags[(95 * row_count + 99) // 100] AS lag_p95,
       lags[(99 * row_count + 99) // 100] AS lag_p99,
       lags[row_count] AS lag_max
FROM months

-- Every date of the traffic, null included, with the day, week and month that it lies in.
SELECT date, unnest(['day', 'week', 'month']) AS grain,
       unnest([date, date_trunc('week', date)::DATE, date_trunc('month', date)::DATE]) AS period_start
FROM (SELECT date FROM requests_report UNION SELECT date FROM impressions_report)

WITH campaigns AS (
    SELECT id_im AS flight_id, booked_until, max(date) AS last_date, sum(impressions)::BIGINT AS impressions
    FROM (SELECT id_im, max(end_date) AS booked_until FROM payment WHERE id_im IS NOT NULL GROUP BY 1)
    LEFT JOIN (FROM impressions_report WHERE date IS NOT NULL AND impressions > 0) ON id_im = flight_id::VARCHAR
    GROUP BY 1, 2
), dated AS (
    SELECT *, (SELECT max(date) FROM impressions_report WHERE impressions > 0) AS today FROM campaigns
)
SELECT * EXCLUDE (today),
       if(last_date IS NULL, NULL, greatest(least(booked_until, today) - last_date, 0))::INTEGER AS idle_days,
       CASE WHEN last_date IS NULL THEN 'never_delivered'
            WHEN booked_until IS NULL THEN 'open_ended'
            WHEN last_date > booked_until THEN 'overran'
            WHEN booked_until > today THEN if(idle_days > 7, 'stalled', 'running')
            ELSE if(idle_days > 7, 'ended_early', 'completed')
       END AS status
FROM dated

WITH daily AS (
    SELECT ifnull(app_id, 'no data') AS app_id, date,
           sum(requests) AS requests, sum(impressions) AS impressions, sum(clicks) AS clicks
    FROM (FROM requests_report UNION ALL BY NAME FROM impressions_report)
    WHERE date IS NOT NULL
    GROUP BY 1, 2
), weeks AS (
    SELECT today.app_id, today.date,
           ifnull(sum(past.requests) FILTER (today.date - past.date < 7), 0)::BIGINT AS requests_7d,
           ifnull(sum(past.impressions) FILTER (today.date - past.date < 7), 0)::BIGINT AS impressions_7d,
           ifnull(sum(past.clicks) FILTER (today.date - past.date < 7), 0)::BIGINT AS clicks_7d,
           ifnull(sum(past.impressions) FILTER (today.date - past.date >= 7), 0)::BIGINT AS impressions_prior_7d
    FROM daily today
    JOIN daily past ON past.app_id = today.app_id AND today.date - past.date BETWEEN 0 AND 13
    GROUP BY 1, 2
)
SELECT *, impressions_7d / nullif(requests_7d, 0) AS fill_rate_7d, clicks_7d / nullif(impressions_7d, 0) AS ctr_7d
FROM weeks

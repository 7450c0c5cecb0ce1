WITH active AS (
    SELECT app_id, date_trunc('month', date)::DATE AS month, sum(requests) AS requests
    FROM requests_report
    WHERE app_id IS NOT NULL AND date IS NOT NULL AND requests > 0
    GROUP BY 1, 2
), followed AS (
    SELECT app_id, cohort_month, unnest(generate_series(0, date_diff('month', cohort_month, last_month))) AS age
    FROM (SELECT app_id, min(month) AS cohort_month, max(max(month)) OVER () AS last_month FROM active GROUP BY 1)
)
SELECT cohort_month, age::INTEGER AS month_offset, count(*) AS cohort_apps, count(active.app_id) AS active_apps,
       ifnull(sum(requests), 0)::BIGINT AS requests, count(active.app_id) / count(*) AS retention
FROM followed
LEFT JOIN active ON active.app_id = followed.app_id AND date_diff('month', cohort_month, active.month) = age
GROUP BY 1, 2

WITH daily AS (
    SELECT app_id, date, sum(requests)::BIGINT AS requests
    FROM requests_report
    WHERE app_id IS NOT NULL AND date IS NOT NULL AND requests IS NOT NULL
    GROUP BY 1, 2
), judged AS (
    SELECT today.*, count(*)::INTEGER AS history_days, median(past.requests)::DOUBLE AS baseline
    FROM daily today
    JOIN daily past ON past.app_id = today.app_id AND today.date - past.date BETWEEN 1 AND 28
    GROUP BY 1, 2, 3
)
SELECT *, if(requests > baseline, 'spike', 'drop') AS direction
FROM judged
WHERE history_days >= 14 AND baseline > 0 AND (requests > 5 * baseline OR 5 * requests < baseline)

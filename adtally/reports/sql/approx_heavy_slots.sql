WITH slots AS (
    SELECT date_trunc('month', date)::DATE AS month, app_id, pad_id, block_id, sum(requests)::BIGINT AS requests
    FROM requests_report
    WHERE date IS NOT NULL AND requests > 0
    GROUP BY 1, 2, 3, 4
)
SELECT *, (sum(requests) OVER (PARTITION BY month))::BIGINT AS month_requests
FROM slots
QUALIFY 500 * requests >= month_requests

WITH delivered AS (
    SELECT flight_id, date_trunc('month', date)::DATE AS month,
           sum(impressions)::BIGINT AS impressions, sum(complete_views)::BIGINT AS views
    FROM impressions_report
    WHERE income_source IN ('Com', 'Special projects') AND flight_id IS NOT NULL AND date IS NOT NULL
    GROUP BY 1, 2
), stated AS (
    SELECT *, date_trunc('month', month_)::DATE AS month, lower(trim(measure, ' ')) = '100% досмотр' AS means_views
    FROM complete_views
)
SELECT flight_id, month,
       CASE WHEN count(measure) = 0 THEN 'missing'
            WHEN count(DISTINCT measure IS DISTINCT FROM '100% досмотр') FILTER (month_ = month) = 2 THEN 'conflicting'
            WHEN count(DISTINCT means_views) = 2 THEN 'conflicting'
            WHEN max(means_views) AND count(*) FILTER (measure = '100% досмотр' AND month_ = month) = 0 THEN 'ignored'
       END AS status,
       impressions, views AS complete_views
FROM delivered
LEFT JOIN stated USING (flight_id, month)
GROUP BY flight_id, month, impressions, views
HAVING status IS NOT NULL

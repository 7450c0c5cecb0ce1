-- uses: traffic_mart, revenue_mart
WITH entries AS (
    SELECT 'requests' AS origin, date, requests FROM requests_report
    UNION ALL BY NAME SELECT 'delivery' AS origin, date, impressions FROM impressions_report
    UNION ALL BY NAME SELECT 'traffic' AS origin, date, requests, impressions FROM traffic_mart
    UNION ALL BY NAME SELECT 'revenue' AS origin, date, impressions FROM revenue_mart
), totals AS (
    SELECT date,
           ifnull(sum(requests) FILTER (origin = 'requests'), 0)::BIGINT AS source_requests,
           ifnull(sum(requests) FILTER (origin = 'traffic'), 0)::BIGINT AS traffic_requests,
           ifnull(sum(impressions) FILTER (origin = 'delivery'), 0)::BIGINT AS source_impressions,
           ifnull(sum(impressions) FILTER (origin = 'traffic'), 0)::BIGINT AS traffic_impressions,
           ifnull(sum(impressions) FILTER (origin = 'revenue'), 0)::BIGINT AS revenue_impressions,
           count(*) FILTER (origin = 'delivery') AS source_rows,
           count(*) FILTER (origin = 'revenue') AS revenue_rows
    FROM entries
    GROUP BY 1
)
SELECT *, [traffic_requests, traffic_impressions, revenue_impressions, revenue_rows]
          = [source_requests, source_impressions, source_impressions, source_rows] AS balanced
FROM totals

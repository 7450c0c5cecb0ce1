-- uses: traffic_mart, revenue_mart
WITH months AS (
    SELECT mart, date_trunc('month', date)::DATE AS month, count(*) AS row_count,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(gross_blended) AS gross_blended
    FROM (SELECT 'traffic' AS mart, date, impressions, clicks FROM traffic_mart
          UNION ALL BY NAME
          SELECT 'revenue' AS mart, date, impressions, clicks, gross_blended FROM revenue_mart)
    GROUP BY 1, 2
)
SELECT mart, month,
       if(row_number() OVER (own ORDER BY month NULLS LAST) <= count(*) OVER own // 2, 1, 2) AS run_number,
       row_count, impressions, clicks, gross_blended
FROM months
WINDOW own AS (PARTITION BY mart)

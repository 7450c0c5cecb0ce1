WITH cells AS (
    SELECT app_id, sum(impressions) AS shown, sum(clicks) AS clicked,
           sum(sum(clicks)) OVER others / sum(sum(impressions)) OVER others AS peer_rate
    FROM impressions_report
    WHERE app_id IS NOT NULL AND impressions > 0 AND clicks >= 0
    GROUP BY app_id, pad_id, block_id, eid2
    WINDOW others AS (PARTITION BY pad_id, block_id, eid2
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT app_id, sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks,
       sum(shown * peer_rate) AS expected_clicks,
       clicks / nullif(expected_clicks, 0) AS click_ratio,
       expected_clicks >= 10 AND click_ratio > 3 AS suspect
FROM cells
WHERE peer_rate IS NOT NULL
GROUP BY 1

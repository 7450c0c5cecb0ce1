WITH delivered AS (
    SELECT date,
           ifnull(sum(impressions) FILTER (eid2 IN (SELECT eid2 FROM model_mapping WHERE model = 'Model X')), 0)::BIGINT
               AS x_impressions,
           ifnull(sum(impressions) FILTER (eid2 IN (SELECT eid2 FROM model_mapping WHERE model = 'Model X02')), 0)
               ::BIGINT AS x02_impressions
    FROM impressions_report
    WHERE date IS NOT NULL
    GROUP BY 1
), counted AS (
    SELECT server_received_date AS date,
           CASE WHEN count(DISTINCT model) < 2 THEN 'missing'
                WHEN count(*) > 2 THEN 'repeated'
                WHEN sum(active_users) <= 0 THEN 'no_users'
                ELSE 'ok'
           END AS status,
           sum(active_users) FILTER (model = 'Model X') / sum(active_users) AS share
    FROM xau_b2b2c
    WHERE metric = 'dau' AND model IN ('Model X', 'Model X02') AND active_users IS NOT NULL
    GROUP BY 1
)
SELECT date, ifnull(counted.status, 'missing') AS status, if(counted.status = 'ok', share, NULL) AS dau_share,
       x_impressions, x02_impressions, x_impressions / nullif(x_impressions + x02_impressions, 0) AS delivery_share
FROM delivered
LEFT JOIN counted USING (date)

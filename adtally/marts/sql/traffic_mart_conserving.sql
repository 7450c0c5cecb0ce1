WITH devices AS (
    SELECT eid2, min(model) AS model FROM model_mapping GROUP BY eid2
), shares AS (
    SELECT server_received_date AS date,
           sum(active_users) FILTER (model = 'Model X')::DOUBLE / nullif(sum(active_users), 0)::DOUBLE AS share
    FROM xau_b2b2c
    WHERE metric = 'dau' AND model IN ('Model X', 'Model X02')
    GROUP BY 1
), asked AS (
    SELECT date, pad_id, block_id, ifnull(model, 'no data') AS model, ifnull(app_id, 'no data') AS app_id,
           ifnull(space_id, 'no data') AS space_id, ifnull(sum(requests), 0)::BIGINT AS logged
    FROM requests_report
    LEFT JOIN devices USING (eid2)
    GROUP BY 1, 2, 3, 4, 5, 6
), divided AS (
    SELECT asked.*, if(model = 'Model X', round(logged * ifnull(share, 1))::BIGINT, logged) AS kept
    FROM asked
    LEFT JOIN shares USING (date)
), entries AS (
    SELECT date, pad_id, block_id, model, app_id, space_id, kept AS requests, 0 AS impressions, 0 AS clicks
    FROM divided
    UNION ALL
    SELECT date, pad_id, block_id, 'Model X02', app_id, space_id, logged - kept, 0, 0
    FROM divided
    WHERE model = 'Model X'
    UNION ALL
    SELECT date, pad_id, block_id, ifnull(model, 'no data'), ifnull(app_id, 'no data'),
           ifnull(space_id, 'no data'), 0, ifnull(impressions, 0), ifnull(clicks, 0)
    FROM impressions_report
    LEFT JOIN devices USING (eid2)
)
SELECT date, pad_id, block_id, model, app_id, space_id, sum(requests)::BIGINT AS requests,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       if(model = 'Model X02', 'b2b2c', 'b2c') AS channel
FROM entries
GROUP BY 1, 2, 3, 4, 5, 6

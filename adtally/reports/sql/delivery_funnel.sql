WITH totals AS (
    SELECT date_trunc('month', date)::DATE AS month, pad_id, block_id,
           sum(requests)::BIGINT AS requests,
           sum(loads)::BIGINT AS loads,
           sum(impressions)::BIGINT AS impressions,
           sum(viewable_impressions)::BIGINT AS viewable_impressions,
           sum(complete_views)::BIGINT AS complete_views,
           sum(clicks)::BIGINT AS clicks
    FROM (FROM requests_report UNION ALL BY NAME FROM impressions_report)
    GROUP BY 1, 2, 3
)
SELECT *,
       loads / nullif(requests, 0) AS load_rate,
       impressions / nullif(loads, 0) AS show_rate,
       viewable_impressions / nullif(impressions, 0) AS view_rate,
       complete_views / nullif(impressions, 0) AS completion_rate,
       clicks / nullif(impressions, 0) AS ctr
FROM totals

-- uses: priced_rows
WITH scenarios AS (
    SELECT unnest([10, 20, 30, 50]) AS share_percent, month, app_name,
           ifnull(campaign_net::DOUBLE * weight, net_forecast) AS net
    FROM priced_rows
    WHERE format IN ('Rewarded Video', 'Fullscreen(COM)')
)
SELECT share_percent, month, app_name,
       sum(net * share_percent / 100) AS revenue_blended,
       sum(net * (100 - share_percent) / 100) AS developer_blended
FROM scenarios
GROUP BY 1, 2, 3

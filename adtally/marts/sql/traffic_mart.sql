-- uses: split_requests, daily_delivery
WITH paired AS (
    SELECT date, pad_id, block_id, model, app_id, space_id,
           ifnull(asked.surface_group, shown.surface_group) AS surface_group,
           round(requests)::BIGINT AS requests, impressions, clicks
    FROM split_requests asked
    FULL JOIN daily_delivery shown USING (date, pad_id, block_id, model, app_id, space_id)
)
SELECT date, ifnull(adv_format1, 'no data') AS format, pad_id, block_id,
       ifnull(block_inventar, 'no data') AS format_group,
       ifnull(bp_format, 'no data') AS bp_format,
       model, surface_group, app_id, space_id, requests, impressions, clicks,
       if(model = 'Model X02', 'b2b2c', 'b2c') AS channel
FROM paired
LEFT JOIN adv_format_mapping USING (pad_id, block_id)

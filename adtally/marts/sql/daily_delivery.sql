SELECT d.date, d.pad_id, d.block_id,
       ifnull(d.app_id, 'no data') AS app_id,
       ifnull(d.space_id, 'no data') AS space_id,
       ifnull(device.model, 'no data') AS model,
       ifnull(device.surface_group, 'no data') AS surface_group,
       sum(d.impressions)::BIGINT AS impressions,
       sum(d.clicks)::BIGINT AS clicks
FROM impressions_report d
LEFT JOIN model_mapping device USING (eid2)
GROUP BY 1, 2, 3, 4, 5, 6, 7

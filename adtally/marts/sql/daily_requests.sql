SELECT r.date, r.pad_id, r.block_id,
       ifnull(r.app_id, 'no data') AS app_id,
       ifnull(r.space_id, 'no data') AS space_id,
       ifnull(device.model, 'no data') AS model,
       ifnull(device.surface_group, 'no data') AS surface_group,
       sum(r.requests)::BIGINT AS requests
FROM requests_report r
LEFT JOIN model_mapping device USING (eid2)
GROUP BY 1, 2, 3, 4, 5, 6, 7

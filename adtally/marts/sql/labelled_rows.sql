-- uses: billed_rows
SELECT billed_rows.*, ifnull(device.model, 'no data') AS model, device.surface_group,
       if(device.model = 'Model X02', 'b2b2c', 'b2c') AS channel
FROM billed_rows
LEFT JOIN model_mapping device USING (eid2)

-- Delivery with its formats and billable units, before the device lookup can repeat any row.
SELECT d.* REPLACE (d.flight_id::VARCHAR AS flight_id),
       date_trunc('month', d.date)::DATE AS month,
       ifnull(d.app_id, 'no data') AS app_name,
       ifnull(placement.adv_format1, 'no data') AS format,
       ifnull(placement.block_inventar, 'no data') AS format_group,
       ifnull(placement.bp_format, 'no data') AS bp_format,
       placement.adv_format_com AS billing_format,
       terms.measure,
       if(terms.measure = '100% досмотр', d.complete_views, d.impressions) AS billable_units,
       if(placement.adv_format1 IN ('Rewarded Video', 'Fullscreen(COM)'), 0.2, 1)::DOUBLE AS platform_share,
       if(d.income_source IN ('Com', 'Special projects'), 1, 0) AS is_paid
FROM impressions_report d
LEFT JOIN adv_format_mapping placement USING (pad_id, block_id)
LEFT JOIN complete_views terms
       ON terms.flight_id = d.flight_id AND terms.month_ = date_trunc('month', d.date)::DATE

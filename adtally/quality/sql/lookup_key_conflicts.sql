WITH listed (table_name, key_text, variant) AS (
    SELECT 'model_mapping', eid2, [model, surface_group] FROM model_mapping
    UNION ALL
    SELECT 'adv_format_mapping', pad_id || '|' || block_id, [adv_format1, block_inventar, bp_format, adv_format_com]
    FROM adv_format_mapping
    UNION ALL
    SELECT 'complete_views', flight_id || '|' || month_, [measure] FROM complete_views
    UNION ALL
    SELECT 'xau_b2b2c', server_received_date || '|' || model || '|' || metric, [surface_group, active_users::VARCHAR]
    FROM xau_b2b2c
), carried AS (
    SELECT table_name, key_text, count(*) AS carriers
    FROM (SELECT unnest(['model_mapping', 'adv_format_mapping', 'complete_views']) AS table_name,
                 unnest([eid2, pad_id || '|' || block_id, flight_id || '|' || date_trunc('month', date)::DATE])
                     AS key_text
          FROM impressions_report)
    GROUP BY 1, 2
)
SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT variant) AS variants,
       if(table_name = 'xau_b2b2c', NULL, ifnull(max(carriers), 0)) AS delivery_rows
FROM listed
LEFT JOIN carried USING (table_name, key_text)
WHERE key_text IS NOT NULL
GROUP BY 1, 2
HAVING row_count > 1

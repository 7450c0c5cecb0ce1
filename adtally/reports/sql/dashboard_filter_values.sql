WITH labelled AS (
    SELECT date, impressions, adv_format1 AS format, block_inventar AS format_group, model,
           flight_id::VARCHAR AS flight_id, app_id AS app_name, if(model = 'Model X02', 'b2b2c', 'b2c') AS channel
    FROM impressions_report
    LEFT JOIN model_mapping USING (eid2)
    LEFT JOIN adv_format_mapping USING (pad_id, block_id)
)
SELECT dimension, ifnull(label, 'no data') AS label, count(*) AS row_count, sum(impressions)::BIGINT AS impressions,
       min(date) AS first_date, max(date) AS last_date
FROM labelled
UNPIVOT INCLUDE NULLS (label FOR dimension IN (format, format_group, model, flight_id, app_name, channel))
GROUP BY 1, 2

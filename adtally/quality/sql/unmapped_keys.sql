WITH facts AS (
    SELECT 'requests_report' AS table_name, eid2, pad_id, block_id, date, requests AS volume FROM requests_report
    UNION ALL
    SELECT 'impressions_report', eid2, pad_id, block_id, date, impressions FROM impressions_report
), unmapped AS (
    SELECT table_name, 'device' AS kind, eid2, date, volume FROM facts ANTI JOIN model_mapping USING (eid2)
    UNION ALL BY NAME
    SELECT table_name, 'placement' AS kind, pad_id, block_id, date, volume
    FROM facts ANTI JOIN adv_format_mapping USING (pad_id, block_id)
)
SELECT table_name, kind, eid2, pad_id, block_id, count(*) AS row_count, sum(volume)::BIGINT AS volume,
       min(date) AS first_date, max(date) AS last_date
FROM unmapped
GROUP BY 1, 2, 3, 4, 5

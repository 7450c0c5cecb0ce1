WITH logged AS (
    SELECT pad_id, block_id, nullif(lower(trim(adv_format, ' ')), '') AS raw_name
    FROM requests_report
    WHERE pad_id IS NOT NULL AND block_id IS NOT NULL
), unmapped AS (
    SELECT DISTINCT ON (pad_id, block_id) pad_id, block_id, raw_name
    FROM logged
    ANTI JOIN adv_format_mapping USING (pad_id, block_id)
    GROUP BY 1, 2, 3
    ORDER BY count(raw_name) DESC, raw_name
), ballots AS (
    SELECT raw_name, adv_format1 AS suggested_format, count(*) AS votes,
           count(*) / sum(count(*)) OVER (PARTITION BY raw_name) AS confidence
    FROM logged
    JOIN (SELECT DISTINCT pad_id, block_id, adv_format1 FROM adv_format_mapping) USING (pad_id, block_id)
    WHERE adv_format1 IS NOT NULL
    GROUP BY 1, 2
)
SELECT DISTINCT ON (pad_id, block_id) unmapped.*, suggested_format, votes, confidence
FROM unmapped
LEFT JOIN ballots USING (raw_name)
ORDER BY votes DESC, suggested_format

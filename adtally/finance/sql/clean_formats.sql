SELECT *
FROM adv_format_mapping
QUALIFY pad_id IS NULL OR block_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY pad_id, block_id ORDER BY adv_format1, block_inventar, bp_format, adv_format_com
)

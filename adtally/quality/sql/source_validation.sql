WITH declared (table_name, column_name, column_type) AS (
    SELECT 'requests_report', column_name, column_type FROM (DESCRIBE requests_report)
    UNION ALL SELECT 'impressions_report', column_name, column_type FROM (DESCRIBE impressions_report)
    UNION ALL SELECT 'payment', column_name, column_type FROM (DESCRIBE payment)
    UNION ALL SELECT 'complete_views', column_name, column_type FROM (DESCRIBE complete_views)
    UNION ALL SELECT 'xau_b2b2c', column_name, column_type FROM (DESCRIBE xau_b2b2c)
    UNION ALL SELECT 'adv_format_mapping', column_name, column_type FROM (DESCRIBE adv_format_mapping)
    UNION ALL SELECT 'model_mapping', column_name, column_type FROM (DESCRIBE model_mapping)
), cells (table_name, column_name, cell) AS (
    SELECT 'requests_report', * FROM (SELECT COLUMNS(*)::VARCHAR FROM requests_report)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'impressions_report', * FROM (SELECT COLUMNS(*)::VARCHAR FROM impressions_report)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payment', * FROM (SELECT COLUMNS(*)::VARCHAR FROM payment)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'complete_views', * FROM (SELECT COLUMNS(*)::VARCHAR FROM complete_views)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'xau_b2b2c', * FROM (SELECT COLUMNS(*)::VARCHAR FROM xau_b2b2c)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'adv_format_mapping', * FROM (SELECT COLUMNS(*)::VARCHAR FROM adv_format_mapping)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'model_mapping', * FROM (SELECT COLUMNS(*)::VARCHAR FROM model_mapping)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count,
       count(*) FILTER (
           CASE WHEN column_name IN ('requests', 'loads', 'impressions', 'viewable_impressions', 'complete_views',
                                     'clicks', 'active_users') THEN cell LIKE '-%'
                WHEN column_name = 'month_' THEN day(cell::DATE) <> 1
                WHEN column_name = 'month_end' THEN day(cell::DATE + 1) <> 1
                WHEN column_name = 'metric' THEN cell NOT IN ('dau', 'wau', 'mau')
                WHEN column_type = 'VARCHAR' THEN cell = '' OR cell <> trim(cell, ' ')
           END
       ) AS invalid_count
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2

WITH copy_sets (table_name, day, value, copies) AS (
    SELECT 'requests_report', date, requests::DECIMAL(28, 2), copies
    FROM (SELECT * EXCLUDE (load_date), count(*) AS copies FROM requests_report GROUP BY ALL)
    UNION ALL
    SELECT 'impressions_report', date, impressions, copies
    FROM (SELECT * EXCLUDE (load_date), count(*) AS copies FROM impressions_report GROUP BY ALL)
    UNION ALL
    SELECT 'payment', period1, amount, copies
    FROM (SELECT * EXCLUDE (load_date), count(*) AS copies FROM payment GROUP BY ALL)
)
SELECT table_name, date_trunc('month', day)::DATE AS month,
       sum(copies)::BIGINT AS row_count,
       count(*) FILTER (copies > 1) AS repeated_sets,
       sum(copies - 1)::BIGINT AS surplus_rows,
       ifnull(sum(value * (copies - 1)), 0)::DECIMAL(28, 2) AS surplus_value
FROM copy_sets
GROUP BY 1, 2

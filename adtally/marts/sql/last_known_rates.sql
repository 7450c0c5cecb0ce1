-- uses: rated_rows
WITH prices AS (
    SELECT DISTINCT ON (format) format, unit_price AS last_unit_price, date AS price_date
    FROM rated_rows
    WHERE unit_price IS NOT NULL
    ORDER BY format, date DESC, billing_format DESC NULLS LAST, measure DESC NULLS LAST
), shares AS (
    SELECT DISTINCT ON (format) format, seller_share AS last_seller_share, date AS share_date
    FROM rated_rows
    WHERE seller_share IS NOT NULL
    ORDER BY format, date DESC, billing_format DESC NULLS LAST, measure DESC NULLS LAST
)
SELECT *
FROM (SELECT DISTINCT format FROM rated_rows)
LEFT JOIN prices USING (format)
LEFT JOIN shares USING (format)

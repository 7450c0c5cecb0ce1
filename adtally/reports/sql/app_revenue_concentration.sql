-- uses: revenue_mart
WITH apps AS (
    SELECT app_id, sum(gross_blended) AS gross
    FROM revenue_mart
    WHERE app_id IS NOT NULL
    GROUP BY 1
    HAVING round(gross, 2) > 0
), ranked AS (
    SELECT app_id, row_number() OVER (ORDER BY round(gross, 2) DESC, app_id) AS place, gross,
           gross / sum(gross) OVER () AS share
    FROM apps
)
SELECT *, sum(share) OVER (ORDER BY place) AS cumulative_share, cumulative_share - share < 0.8 AS core
FROM ranked

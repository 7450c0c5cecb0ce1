-- uses: revenue_mart
WITH apps AS (
    SELECT month, format_group, app_id, sum(revenue_blended) AS revenue_blended
    FROM revenue_mart
    WHERE month IS NOT NULL AND app_id IS NOT NULL AND revenue_blended IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT month, format_group,
       (row_number() OVER (peers ORDER BY round(revenue_blended, 2) DESC, app_id))::INTEGER AS place,
       app_id, revenue_blended,
       revenue_blended / nullif(sum(revenue_blended) OVER peers, 0) AS share
FROM apps
WINDOW peers AS (PARTITION BY month, format_group)
QUALIFY place <= 10

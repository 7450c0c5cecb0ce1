-- uses: traffic_mart
WITH days AS (
    SELECT date, max(max(load_date)) OVER () - max(load_date) < 7 AS refreshed
    FROM (SELECT date, load_date FROM requests_report UNION ALL SELECT date, load_date FROM impressions_report)
    GROUP BY 1
)
SELECT traffic_mart.*, refreshed
FROM traffic_mart
JOIN days ON days.date IS NOT DISTINCT FROM traffic_mart.date

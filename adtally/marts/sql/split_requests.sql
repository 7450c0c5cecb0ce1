-- uses: daily_requests, audience_share
WITH weighted AS (
    SELECT daily_requests.*, ifnull(share, 1) AS kept
    FROM daily_requests
    LEFT JOIN audience_share USING (date, model)
)
SELECT * EXCLUDE (kept) REPLACE (requests::DOUBLE AS requests) FROM weighted WHERE model <> 'Model X'
UNION ALL
SELECT * EXCLUDE (kept) REPLACE (requests * kept AS requests) FROM weighted WHERE model = 'Model X'
UNION ALL
SELECT * EXCLUDE (kept) REPLACE ('Model X02' AS model, 'Devices' AS surface_group, requests * (1 - kept) AS requests)
FROM weighted
WHERE weighted.model = 'Model X'

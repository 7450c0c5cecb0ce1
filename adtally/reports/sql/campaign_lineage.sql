WITH RECURSIVE campaigns AS (
    SELECT flight_id, sum(impressions) AS impressions FROM impressions_report WHERE flight_id IS NOT NULL GROUP BY 1
), names AS (
    SELECT DISTINCT flight_id, trim(campaign, ' ') AS name
    FROM impressions_report
    WHERE flight_id IS NOT NULL AND name <> ''
), relatives (flight_id, relative_id) AS (
    SELECT flight_id, flight_id FROM campaigns
    UNION
    SELECT relatives.flight_id, theirs.flight_id
    FROM relatives
    JOIN names ours ON ours.flight_id = relatives.relative_id
    JOIN names theirs USING (name)
)
SELECT relatives.flight_id, min(relative_id) AS family_id, count(*) AS family_size,
       sum(impressions)::BIGINT AS family_impressions
FROM relatives
JOIN campaigns ON campaigns.flight_id = relative_id
GROUP BY 1

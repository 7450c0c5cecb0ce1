-- DuckDB counts edits in bytes, so each pair of names is first spelt in a one-byte alphabet of its own.
WITH unknown_lines AS (
    SELECT date_trunc('month', period1)::DATE AS month, rk_name, count(*) AS invoice_lines,
           sum(amount)::DECIMAL(28, 2) AS amount
    FROM payment
    ANTI JOIN impressions_report ON id_im = flight_id::VARCHAR
    GROUP BY 1, 2
), typed AS (
    SELECT month, rk_name, regexp_replace(lower(rk_name), '[^\p{L}\p{Nd}]', '', 'g') AS probe FROM unknown_lines
), delivered AS (
    SELECT DISTINCT date_trunc('month', date)::DATE AS month, flight_id,
           regexp_replace(lower(campaign), '[^\p{L}\p{Nd}]', '', 'g') AS candidate
    FROM impressions_report
    WHERE flight_id IS NOT NULL
), pairs AS (
    SELECT *, array_to_string(list_sort(list_distinct(string_split(probe || candidate, ''))), '') AS letters,
           (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) codes (code)) AS alphabet
    FROM typed
    JOIN delivered USING (month)
    WHERE probe <> '' AND candidate <> '' AND abs(length(probe) - length(candidate)) <= 2
), closest AS (
    SELECT DISTINCT ON (month, rk_name) month, rk_name, flight_id,
           levenshtein(translate(probe, letters, alphabet), translate(candidate, letters, alphabet))::INTEGER
               AS distance
    FROM pairs
    WHERE distance <= 2
    ORDER BY distance, flight_id
)
SELECT unknown_lines.*, flight_id, distance
FROM unknown_lines
LEFT JOIN closest USING (month, rk_name)

SELECT *
FROM complete_views
QUALIFY flight_id IS NULL OR month_ IS NULL OR 1 = row_number() OVER (PARTITION BY flight_id, month_ ORDER BY measure)

-- uses: latest_delivery
SELECT *
FROM latest_delivery
WHERE date IS NOT NULL AND pad_id IS NOT NULL AND block_id IS NOT NULL AND flight_id IS NOT NULL
  AND least(loads, impressions, viewable_impressions, complete_views, clicks) >= 0
  AND ifnull(clicks, 0) <= impressions

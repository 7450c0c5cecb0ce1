SELECT id, date, load_date, flight_id, impressions, clicks,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN pad_id IS NULL OR block_id IS NULL THEN 'no_placement'
            WHEN flight_id IS NULL THEN 'no_campaign'
            WHEN impressions IS NULL THEN 'no_impressions'
            WHEN loads < 0 OR impressions < 0 OR viewable_impressions < 0 OR complete_views < 0 OR clicks < 0
                THEN 'negative_count'
            WHEN clicks > impressions THEN 'excess_clicks'
            ELSE 'accepted'
       END AS status
FROM impressions_report

SELECT *
FROM impressions_report
QUALIFY id IS NULL OR 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY load_date DESC, impressions DESC NULLS LAST, date DESC NULLS LAST, income_source DESC NULLS LAST,
             pad_id DESC NULLS LAST, block_id DESC NULLS LAST, adv_format DESC NULLS LAST, flight_id DESC NULLS LAST,
             campaign DESC NULLS LAST, eid2 DESC NULLS LAST, app_id DESC NULLS LAST, space_id DESC NULLS LAST,
             loads DESC NULLS LAST, viewable_impressions DESC NULLS LAST, complete_views DESC NULLS LAST,
             clicks DESC NULLS LAST
)

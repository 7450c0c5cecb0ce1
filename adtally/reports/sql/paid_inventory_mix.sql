WITH totals AS (
    SELECT date_trunc('week', date)::DATE AS week_start, ifnull(adv_format1, 'no data') AS format,
           sum(if(income_source = 'Com', ifnull(impressions, 0), 0))::BIGINT AS commercial,
           sum(if(income_source = 'Special projects', ifnull(impressions, 0), 0))::BIGINT AS special,
           sum(if(income_source IN ('Com', 'Special projects'), 0, ifnull(impressions, 0)))::BIGINT AS unpaid
    FROM impressions_report
    LEFT JOIN adv_format_mapping USING (pad_id, block_id)
    GROUP BY 1, 2
)
SELECT *, (commercial + special) / nullif(commercial + special + unpaid, 0) AS paid_share
FROM totals

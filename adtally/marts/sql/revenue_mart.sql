-- uses: priced_rows
SELECT id, date, pad_id, block_id, adv_format, eid2, app_id, space_id, flight_id, income_source, campaign,
       loads, impressions, viewable_impressions, complete_views, clicks,
       month, measure, billable_units, platform_share, app_name, campaign_units, campaign_net, revenue_actual,
       format, format_group, model, surface_group, bp_format,
       developer_actual, campaign_gross, campaign_seller, gross_actual, seller_actual, paying_units,
       month_seller, month_units, month_gross, month_paying_units, unit_price, seller_share, paying_ratio,
       forecast_unit_price, forecast_seller_share, is_paid,
       revenue_forecast, developer_forecast, gross_forecast, seller_forecast,
       revenue_blended, developer_blended, seller_blended, gross_blended,
       NULL::DOUBLE AS sum_app, NULL::VARCHAR AS client, channel
FROM priced_rows

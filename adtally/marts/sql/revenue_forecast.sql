-- uses: priced_rows
SELECT id, date, flight_id, format, billing_format, measure, billable_units,
       forecast_unit_price, forecast_seller_share,
       gross_forecast, revenue_forecast, developer_forecast, seller_forecast,
       gross_blended, revenue_blended, developer_blended, seller_blended
FROM priced_rows

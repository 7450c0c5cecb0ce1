-- uses: rated_rows, last_known_rates, payment_cutoffs
WITH carried AS (
    SELECT dated.*,
           if(is_forecast, last_unit_price, NULL) AS forecast_unit_price,
           if(is_forecast, last_seller_share, NULL) AS forecast_seller_share
    FROM (SELECT *, date > (SELECT forecast_cutoff FROM payment_cutoffs) AS is_forecast FROM rated_rows) dated
    JOIN last_known_rates USING (format)
), forecast AS (
    SELECT *,
           forecast_unit_price * billable_units AS list_value,
           is_paid * list_value AS gross_forecast,
           gross_forecast * (1 - forecast_seller_share) AS net_forecast,
           net_forecast * platform_share AS revenue_forecast,
           net_forecast * (1 - platform_share) AS developer_forecast,
           list_value * forecast_seller_share AS seller_forecast
    FROM carried
)
SELECT *,
       ifnull(gross_actual, gross_forecast) AS gross_blended,
       ifnull(revenue_actual, revenue_forecast) AS revenue_blended,
       ifnull(developer_actual, developer_forecast) AS developer_blended,
       ifnull(seller_actual, seller_forecast) AS seller_blended
FROM forecast

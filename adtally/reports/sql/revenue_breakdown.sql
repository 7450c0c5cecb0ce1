-- uses: revenue_by_period
SELECT grain, period_start, dimension, ifnull(label, 'no data') AS label,
       sum(revenue_actual) AS revenue_actual, sum(revenue_forecast) AS revenue_forecast,
       sum(revenue_blended) AS revenue_blended, sum(gross_blended) AS gross_blended
FROM revenue_by_period
UNPIVOT INCLUDE NULLS (label FOR dimension IN (format, format_group, model, flight_id, app_name, channel))
GROUP BY 1, 2, 3, 4

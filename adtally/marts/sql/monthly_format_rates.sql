-- uses: allocated_rows
WITH totals AS (
    SELECT billing_format, month, measure,
           sum(fsum(seller_actual)) OVER (PARTITION BY billing_format, month) AS month_seller,
           sum(billable_units)::BIGINT AS month_units,
           fsum(gross_actual) AS month_gross,
           sum(paying_units)::BIGINT AS month_paying_units
    FROM allocated_rows
    GROUP BY 1, 2, 3
)
SELECT *,
       month_gross / nullif(month_paying_units, 0) AS unit_price,
       month_seller / nullif(month_gross, 0) AS seller_share,
       if(month_units > 0, month_paying_units / month_units, NULL) AS paying_ratio
FROM totals

-- uses: invoice_key_repair, campaign_delivery
WITH repairs AS (
    SELECT period1, id_im, number1, flight_id, min(billing_format) AS billing_format
    FROM invoice_key_repair
    JOIN campaign_delivery
      ON flight_id = repaired_id AND month = date_trunc('month', period1)
     AND repaired_format = translate(
             trim(billing_format, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    GROUP BY 1, 2, 3, 4
)
SELECT payment.* REPLACE (ifnull(flight_id, id_im) AS id_im, ifnull(billing_format, number1) AS number1)
FROM payment
LEFT JOIN repairs USING (period1, id_im, number1)

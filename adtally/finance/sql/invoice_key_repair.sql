WITH delivered AS (
    SELECT DISTINCT flight_id::VARCHAR AS flight_id, adv_format_com, date_trunc('month', date) AS month,
           translate(trim(adv_format_com, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM impressions_report
    JOIN adv_format_mapping USING (pad_id, block_id)
), unmatched AS (
    SELECT period1, id_im, number1, amount,
           regexp_extract(id_im, '[0-9]+') AS digits,
           if(digits <> '', ifnull(nullif(ltrim(digits, '0'), ''), '0'), NULL) AS repaired_id,
           translate(trim(number1, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS repaired_format
    FROM payment
    ANTI JOIN delivered ON flight_id = id_im AND adv_format_com = number1 AND month = date_trunc('month', period1)
)
SELECT * EXCLUDE (digits),
       EXISTS (FROM delivered
               WHERE flight_id = repaired_id AND code = repaired_format AND month = date_trunc('month', period1))
           AS recovered
FROM unmatched

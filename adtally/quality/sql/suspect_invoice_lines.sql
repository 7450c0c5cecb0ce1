SELECT *,
       CASE WHEN id_im IS NULL OR number1 IS NULL OR period1 IS NULL THEN 'incomplete_key'
            WHEN amount IS NULL OR gross_revenue IS NULL THEN 'missing_money'
            WHEN least(amount, gross_revenue) < 0 AND greatest(amount, gross_revenue) > 0 THEN 'opposite_signs'
            WHEN abs(gross_revenue) > abs(amount) THEN 'net_above_gross'
            WHEN month_end IS DISTINCT FROM last_day(period1) THEN 'wrong_month_end'
            WHEN month_end > load_date THEN 'future_month'
            WHEN end_date IS NULL THEN 'no_end_date'
            WHEN end_date > (SELECT end_date FROM payment WHERE month_end <= load_date
                             ORDER BY month_end DESC, end_date DESC NULLS FIRST LIMIT 1) THEN 'outlasting_booking'
       END AS problem
FROM payment
WHERE problem IS NOT NULL

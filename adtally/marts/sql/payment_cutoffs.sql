SELECT (SELECT max(month_end) FROM payment) AS settlement_cutoff,
       (SELECT month_end FROM payment ORDER BY end_date DESC NULLS FIRST, month_end DESC NULLS LAST LIMIT 1)
           AS forecast_cutoff

SELECT * EXCLUDE (load_date), min(load_date) AS load_date FROM payment GROUP BY ALL

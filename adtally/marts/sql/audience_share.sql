WITH users AS (
    SELECT server_received_date AS date, model, active_users
    FROM xau_b2b2c
    WHERE metric = 'dau' AND model IN ('Model X', 'Model X02')
), days AS (
    SELECT date, sum(active_users)::BIGINT AS total_users FROM users GROUP BY date
)
SELECT users.*, total_users, active_users / nullif(total_users, 0) AS share
FROM users
JOIN days ON users.date IS NOT DISTINCT FROM days.date

SELECT time_bucket(INTERVAL 4 HOUR, max(created_at) - INTERVAL 48 HOUR) AS start
FROM recommender_runs

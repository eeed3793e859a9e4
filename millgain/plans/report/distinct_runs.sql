SELECT DISTINCT created_at AS run_at FROM recommender_runs WHERE created_at IS NOT NULL

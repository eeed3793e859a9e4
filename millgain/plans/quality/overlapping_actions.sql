-- uses: first_actions, eligible_actions
SELECT slot, f.n_molino,
       count(DISTINCT created_at)
           FILTER (updated_at BETWEEN run_at - INTERVAL 1 HOUR AND run_at) AS n_baseline_runs,
       count(DISTINCT created_at)
           FILTER (updated_at BETWEEN action_at AND action_at + INTERVAL 1 HOUR) AS n_response_runs,
       max(updated_at) FILTER (updated_at < action_at) AS previous_action_at,
       min(updated_at) FILTER (updated_at > action_at) AS next_action_at
FROM first_actions f
LEFT JOIN eligible_actions other ON other.n_molino = f.n_molino AND other.created_at <> f.run_at
GROUP BY slot, f.n_molino

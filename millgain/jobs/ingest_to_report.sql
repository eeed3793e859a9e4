-- uses: ingested_readings, upsert_actions
WITH input_tags AS (SELECT * FROM ingested_readings), recom_implemented AS (SELECT * FROM upsert_actions)
SELECT * FROM (${gain_report})

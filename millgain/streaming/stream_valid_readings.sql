-- uses: valid_readings
SELECT DISTINCT * FROM valid_readings

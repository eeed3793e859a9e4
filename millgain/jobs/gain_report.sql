-- uses: report_cells
PIVOT report_cells ON measure_name IN (
    'caso1mun', 'caso2mun', 'caso1m12', 'caso2m12', 'caso1m11', 'caso2m11',
    'caso1m10', 'caso2m10', 'caso1m9', 'caso2m9', 'caso1m8', 'caso2m8',
    'caso1m7', 'caso2m7', 'caso1m6', 'caso2m6', 'caso1m5', 'caso2m5',
    'caso1m4', 'caso2m4', 'caso1m3', 'caso2m3', 'caso1m2', 'caso2m2',
    'caso1m1', 'caso2m1'
) USING max(gain) GROUP BY slot

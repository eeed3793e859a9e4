-- Every cell of the stored report as a row of its own.
SELECT * FROM stored_report
UNPIVOT INCLUDE NULLS (gain FOR measure_name IN (COLUMNS(* EXCLUDE (slot))))

-- uses: merge_late_readings
-- The corrections, and those of the other readings that landing accepts.
SELECT ts, tag, value
FROM merge_late_readings
WHERE origin <> 'kept'
   OR (ts IS NOT NULL AND tag <> '' AND NOT isnan(value)
       AND tag IN (SELECT unnest([l.tag, l.tagll, l.taghl]) FROM limits_tags l))

-- uses: attach_tag_metadata
SELECT signal.tag, signal.ts, related_equipment, signal.value, low.value AS ll, high.value AS hl
FROM attach_tag_metadata signal
LEFT JOIN input_tags low ON low.tag = signal.tagll AND low.ts = signal.ts
LEFT JOIN input_tags high ON high.tag = signal.taghl AND high.ts = signal.ts

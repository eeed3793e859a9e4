-- Every document with its words, which lie between ASCII white space.
SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
FROM documents

SELECT doc_id,
       md5(array_to_string([coalesce(cell, 'None') FOR cell IN [
           doc_id::VARCHAR, text, lang, source, n_chars::VARCHAR]], '|')) AS row_hash,
       md5(coalesce(lang, 'None') || '|' || coalesce(text, 'None')) AS content_hash
FROM documents

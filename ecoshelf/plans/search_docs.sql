-- Catalog rows as token lists per field; a dot between two digits stays inside a token.
SELECT title, volume, id, 'title' AS field, list_transform(regexp_extract_all(regexp_replace(regexp_replace(lower(title), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '[\p{L}\p{Nd}'||chr(57344)||']+'), lambda t: replace(t, chr(57344), '.')) AS toks FROM catalog
UNION ALL
SELECT title, volume, id, 'volume' AS field, list_transform(regexp_extract_all(regexp_replace(regexp_replace(lower(volume), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '[\p{L}\p{Nd}'||chr(57344)||']+'), lambda t: replace(t, chr(57344), '.')) AS toks FROM catalog

WITH k AS (SELECT from_json(keys_json, '["VARCHAR"]') AS l FROM key_lists WHERE list_name = 'session_sample'),
e AS (SELECT CAST(i AS INTEGER) AS pos, l[i + 1] AS key FROM (SELECT unnest(range(len(l))) AS i, l FROM k))
SELECT pos, key,
  CASE WHEN regexp_full_match(key, 'V[0-9]+_S[0-9]+_I[0-9]+') THEN 'interaction'
       WHEN regexp_full_match(key, 'V[0-9]+_S[0-9]+') THEN 'session' END AS kind,
  CASE WHEN regexp_full_match(key, 'V[0-9]+_S[0-9]+(_I[0-9]+)?') THEN regexp_extract(key, '^V([0-9]+)', 1) END AS vendor,
  CASE WHEN regexp_full_match(key, 'V[0-9]+_S[0-9]+(_I[0-9]+)?') THEN regexp_extract(key, '^V[0-9]+_S([0-9]+)', 1) END AS session,
  CASE WHEN regexp_full_match(key, 'V[0-9]+_S[0-9]+_I[0-9]+') THEN regexp_extract(key, '_I([0-9]+)$', 1) END AS interaction
FROM e

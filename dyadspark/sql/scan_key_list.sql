WITH k AS (SELECT from_json(keys_json, '["VARCHAR"]') AS l FROM key_lists WHERE list_name = 'session_sample'),
e AS (SELECT CAST(i AS INTEGER) AS pos, l[i + 1] AS key FROM (SELECT unnest(range(len(l))) AS i, l FROM k))
SELECT pos, key FROM e

WITH w AS (SELECT path, size_bytes, regexp_replace(regexp_extract(path, '[^/]*$', 0), '\.wav$', '') AS stem
      FROM local_files WHERE ends_with(path, '.wav')),
a AS (SELECT path, regexp_extract(stem, 'V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+', 0) AS file_id,
             regexp_extract(stem, '(V[0-9]+_S[0-9]+_I[0-9]+)_(P[0-9]+)', 1) AS interaction_key,
             regexp_extract(stem, '(V[0-9]+_S[0-9]+_I[0-9]+)_(P[0-9]+)', 2) AS participant, size_bytes
      FROM w WHERE regexp_matches(stem, 'V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+')),
p AS (SELECT interaction_key, list_sort(list(path)) AS paths FROM a GROUP BY interaction_key HAVING count(*) = 2),
s AS (SELECT interaction_key,
             regexp_replace(regexp_extract(paths[1], '[^/]*$', 0), '\.wav$', '') AS s0,
             regexp_replace(regexp_extract(paths[2], '[^/]*$', 0), '\.wav$', '') AS s1 FROM p),
o AS (SELECT interaction_key, CASE WHEN s0 <= s1 THEN s0 ELSE s1 END AS c0, CASE WHEN s0 <= s1 THEN s1 ELSE s0 END AS c1 FROM s)
SELECT interaction_key, c0 AS channel_0_file_id, regexp_extract(c0, '(V[0-9]+_S[0-9]+_I[0-9]+)_(P[0-9]+)', 2) AS channel_0_participant,
       c1 AS channel_1_file_id, regexp_extract(c1, '(V[0-9]+_S[0-9]+_I[0-9]+)_(P[0-9]+)', 2) AS channel_1_participant
FROM o

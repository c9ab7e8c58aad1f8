WITH w AS (SELECT path, size_bytes, regexp_replace(regexp_extract(path, '[^/]*$', 0), '\.wav$', '') AS stem
      FROM local_files WHERE ends_with(path, '.wav')),
a AS (SELECT path, regexp_extract(stem, 'V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+', 0) AS file_id,
             regexp_extract(stem, '(V[0-9]+_S[0-9]+_I[0-9]+)_(P[0-9]+)', 1) AS interaction_key,
             regexp_extract(stem, '(V[0-9]+_S[0-9]+_I[0-9]+)_(P[0-9]+)', 2) AS participant, size_bytes
      FROM w WHERE regexp_matches(stem, 'V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+'))
SELECT interaction_key, count(*) AS n_files, list_sort(list(path)) AS paths, count(*) = 2 AS is_pair
FROM a GROUP BY interaction_key

SELECT regexp_extract(file_id, '^(V[0-9]+_S[0-9]+_I[0-9]+)_', 1) AS interaction_key, count(*) AS n_rows
FROM filelist WHERE label = 'improvised' AND split = 'dev' AND regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)')
GROUP BY 1 HAVING count(*) >= 2

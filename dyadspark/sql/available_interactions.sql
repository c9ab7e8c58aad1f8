SELECT CAST(row_number() OVER (ORDER BY interaction_key) - 1 AS INTEGER) AS rank, interaction_key
FROM (SELECT DISTINCT regexp_extract(file_id, '^(V[0-9]+_S[0-9]+_I[0-9]+)_', 1) AS interaction_key
      FROM filelist WHERE label = 'improvised' AND split = 'dev' AND regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)'))

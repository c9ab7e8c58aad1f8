SELECT row_ord, file_id,
       CASE WHEN coalesce(regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)'), false) THEN 'trailing_text' ELSE 'no_match' END AS reason,
       coalesce(regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)'), false) AS prefix_ok
FROM filelist
WHERE NOT coalesce(regexp_full_match(file_id, 'V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+'), false)

WITH g(grammar, pat) AS (VALUES
  ('digits', '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)'),
  ('word', '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([\pL\pN_]+)'),
  ('search', 'V([0-9]+)_S([0-9]+)_I([0-9]+)_(P[0-9]+)'))
SELECT row_ord, grammar,
       CASE WHEN regexp_matches(file_id, pat) THEN regexp_extract(file_id, pat, 1) END AS vendor,
       CASE WHEN regexp_matches(file_id, pat) THEN regexp_extract(file_id, pat, 2) END AS session,
       CASE WHEN regexp_matches(file_id, pat) THEN regexp_extract(file_id, pat, 3) END AS interaction,
       CASE WHEN regexp_matches(file_id, pat) THEN regexp_extract(file_id, pat, 4) END AS participant
FROM filelist, g

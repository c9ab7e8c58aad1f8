WITH p AS (
  SELECT row_ord, file_id, regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 1) AS v, regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 2) AS s,
         regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 3) AS i, regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 4) AS pp
  FROM filelist WHERE regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)'))
SELECT row_ord, 'V' || v || '_S' || s || '_I' || i || '_P' || pp AS file_key,
       'V' || v || '_S' || s || '_I' || i AS interaction_key, 'V' || v || '_S' || s AS session_key,
       ('V' || v || '_S' || s || '_I' || i || '_P' || pp) = file_id AS same_as_id
FROM p

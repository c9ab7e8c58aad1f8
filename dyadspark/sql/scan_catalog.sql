SELECT file_id, label, split, batch_idx, archive_idx, has_annotation_1p, has_annotation_3p,
       has_imitator_movement, row_ord,
       CASE WHEN regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)') THEN regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 1) END AS vendor,
       CASE WHEN regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)') THEN regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 2) END AS session,
       CASE WHEN regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)') THEN regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 3) END AS interaction,
       CASE WHEN regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)') THEN regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 4) END AS participant,
       coalesce(regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)'), false) AS valid
FROM filelist

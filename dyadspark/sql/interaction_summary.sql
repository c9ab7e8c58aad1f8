WITH p AS (
  SELECT *, regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 1) AS vendor, regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 2) AS session,
         regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 3) AS interaction, regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)', 4) AS participant
  FROM filelist WHERE label = 'improvised' AND split = 'dev' AND regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)'))
SELECT 'V' || vendor || '_S' || session || '_I' || interaction AS interaction_key,
       'V' || vendor || '_S' || session AS session_key, vendor, session, interaction,
       list(participant ORDER BY row_ord) AS participants,
       CAST(count(*) AS INTEGER) AS num_participants,
       list(file_id ORDER BY row_ord) AS file_ids,
       arg_min_null(label, row_ord) AS label, arg_min_null(split, row_ord) AS split,
       arg_min_null(batch_idx, row_ord) AS batch_idx, arg_min_null(archive_idx, row_ord) AS archive_idx
FROM p GROUP BY vendor, session, interaction

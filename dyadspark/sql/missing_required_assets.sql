WITH loc AS (SELECT file_id, arg_min_null(label, row_ord) AS label, arg_min_null(split, row_ord) AS split
             FROM filelist GROUP BY file_id),
x AS (SELECT file_id, label, split,
             label || '/' || split || '/audio/' || file_id || '.wav' NOT IN (SELECT object_key FROM remote_objects) AS missing_audio,
             label || '/' || split || '/metadata/vad/' || file_id || '.jsonl' NOT IN (SELECT object_key FROM remote_objects) AS missing_vad
      FROM loc WHERE label IS NOT NULL AND split IS NOT NULL)
SELECT * FROM x WHERE missing_audio OR missing_vad

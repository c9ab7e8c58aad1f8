WITH k AS (SELECT from_json(keys_json, '["VARCHAR"]') AS l FROM key_lists WHERE list_name = 'single_ids'),
e AS (SELECT CAST(i AS INTEGER) AS pos, l[i + 1] AS key FROM (SELECT unnest(range(len(l))) AS i, l FROM k)),
w AS (SELECT DISTINCT key AS file_id FROM e WHERE key IS NOT NULL),
f AS (SELECT file_id, arg_min_null(label, row_ord) AS label, arg_min_null(split, row_ord) AS split,
             arg_min_null(batch_idx, row_ord) AS batch_idx, arg_min_null(archive_idx, row_ord) AS archive_idx,
             min(row_ord) AS row_ord FROM filelist GROUP BY file_id)
SELECT w.file_id, f.row_ord IS NOT NULL AS found, f.label, f.split, f.batch_idx, f.archive_idx, f.row_ord
FROM w LEFT JOIN f USING (file_id)

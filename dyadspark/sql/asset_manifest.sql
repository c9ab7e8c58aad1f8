WITH k AS (SELECT from_json(keys_json, '["VARCHAR"]') AS l FROM key_lists WHERE list_name = 'single_ids'),
e AS (SELECT CAST(i AS INTEGER) AS pos, l[i + 1] AS key FROM (SELECT unnest(range(len(l))) AS i, l FROM k)),
w AS (SELECT DISTINCT key AS file_id FROM e WHERE key IS NOT NULL),
loc AS (SELECT file_id, arg_min_null(label, row_ord) AS label, arg_min_null(split, row_ord) AS split,
            arg_min_null(batch_idx, row_ord) AS batch_idx, arg_min_null(archive_idx, row_ord) AS archive_idx
            FROM filelist GROUP BY file_id)
SELECT w.file_id, r.ordinal, r.asset_group, r.feature, CASE WHEN loc.label IS NOT NULL AND loc.split IS NOT NULL THEN CASE WHEN r.feature IS NULL
       THEN concat_ws('/', loc.label, loc.split, r.asset_group, w.file_id || '.' || r.ext)
       ELSE concat_ws('/', loc.label, loc.split, r.asset_group, r.feature, w.file_id || '.' || r.ext) END END AS object_key
FROM w JOIN loc ON loc.file_id = w.file_id CROSS JOIN asset_registry r

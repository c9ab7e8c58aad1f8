WITH k AS (SELECT from_json(keys_json, '["VARCHAR"]') AS l FROM key_lists WHERE list_name = 'single_ids'),
e AS (SELECT CAST(i AS INTEGER) AS pos, l[i + 1] AS key FROM (SELECT unnest(range(len(l))) AS i, l FROM k)),
w AS (SELECT DISTINCT key AS file_id FROM e WHERE key IS NOT NULL),
loc AS (SELECT file_id, arg_min_null(label, row_ord) AS label, arg_min_null(split, row_ord) AS split,
            arg_min_null(batch_idx, row_ord) AS batch_idx, arg_min_null(archive_idx, row_ord) AS archive_idx
            FROM filelist GROUP BY file_id),
m AS (SELECT w.file_id, r.ordinal, r.asset_group, r.feature, r.ext, CASE WHEN loc.label IS NOT NULL AND loc.split IS NOT NULL THEN CASE WHEN r.feature IS NULL
       THEN concat_ws('/', loc.label, loc.split, r.asset_group, w.file_id || '.' || r.ext)
       ELSE concat_ws('/', loc.label, loc.split, r.asset_group, r.feature, w.file_id || '.' || r.ext) END END AS object_key
      FROM w JOIN loc ON loc.file_id = w.file_id CROSS JOIN asset_registry r
      WHERE r.asset_group IN ('metadata', 'annotations')),
j AS (SELECT m.*, o.size_bytes, d.body FROM m LEFT JOIN remote_objects o USING (object_key)
      LEFT JOIN metadata_docs d USING (object_key)),
v AS (SELECT *, size_bytes IS NOT NULL AND (CASE WHEN asset_group NOT IN ('metadata', 'annotations') THEN true
                     WHEN body IS NULL THEN false
                     WHEN ext = 'jsonl' THEN coalesce(list_bool_and(list_transform(list_filter(list_transform(string_split(body, chr(10)), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''), lambda x: json_valid(x))), true)
                     ELSE coalesce(json_valid(body), false) END) AS ok FROM j)
SELECT w.file_id, 'id' AS bundle_key, to_json(w.file_id)::VARCHAR AS value_json FROM w JOIN loc USING (file_id)
UNION ALL
SELECT file_id, concat_ws(':', asset_group, feature),
       CASE WHEN ext = 'jsonl' THEN '[' || array_to_string(list_filter(list_transform(string_split(body, chr(10)), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''), ',') || ']'
            ELSE regexp_replace(body, '^\s+|\s+$', '', 'g') END
FROM v WHERE ok

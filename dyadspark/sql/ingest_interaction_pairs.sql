WITH k AS (SELECT from_json(keys_json, '["VARCHAR"]') AS l FROM key_lists WHERE list_name = 'pair_keys'),
e AS (SELECT CAST(i AS INTEGER) AS pos, l[i + 1] AS key FROM (SELECT unnest(range(len(l))) AS i, l FROM k)),
fk AS (SELECT key, min(pos) AS first_pos FROM e GROUP BY key),
km AS (SELECT fk.key, fk.first_pos, f.file_id, f.row_ord FROM fk JOIN filelist f
      ON f.label = 'improvised' AND f.split = 'dev' AND starts_with(f.file_id, fk.key || '_')),
q AS (SELECT key, first_pos FROM km GROUP BY key, first_pos HAVING count(*) >= 2),
r AS (SELECT key, CAST(row_number() OVER (ORDER BY first_pos) - 1 AS INTEGER) AS group_rank FROM q),
t AS (SELECT key, file_id, CAST(row_number() OVER (PARTITION BY key ORDER BY row_ord) - 1 AS INTEGER) AS member_rank FROM km),
sel AS (SELECT t.file_id, r.group_rank, t.member_rank FROM r JOIN t USING (key) WHERE r.group_rank < 1 AND t.member_rank < 2),
w AS (SELECT DISTINCT file_id FROM sel),
loc AS (SELECT file_id, arg_min_null(label, row_ord) AS label, arg_min_null(split, row_ord) AS split,
            arg_min_null(batch_idx, row_ord) AS batch_idx, arg_min_null(archive_idx, row_ord) AS archive_idx
            FROM filelist GROUP BY file_id),
m AS (SELECT w.file_id, r.ordinal, r.asset_group, r.feature, r.ext, CASE WHEN loc.label IS NOT NULL AND loc.split IS NOT NULL THEN CASE WHEN r.feature IS NULL
       THEN concat_ws('/', loc.label, loc.split, r.asset_group, w.file_id || '.' || r.ext)
       ELSE concat_ws('/', loc.label, loc.split, r.asset_group, r.feature, w.file_id || '.' || r.ext) END END AS object_key
      FROM w JOIN loc ON loc.file_id = w.file_id CROSS JOIN asset_registry r
      WHERE true),
j AS (SELECT m.*, o.size_bytes, d.body FROM m LEFT JOIN remote_objects o USING (object_key)
      LEFT JOIN metadata_docs d USING (object_key)),
v AS (SELECT *, size_bytes IS NOT NULL AND (CASE WHEN asset_group NOT IN ('metadata', 'annotations') THEN true
                     WHEN body IS NULL THEN false
                     WHEN ext = 'jsonl' THEN coalesce(list_bool_and(list_transform(list_filter(list_transform(string_split(body, chr(10)), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(11) || chr(12))), lambda x: x <> ''), lambda x: json_valid(x))), true)
                     ELSE coalesce(json_valid(body), false) END) AS ok FROM j),
per AS (SELECT file_id, CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS assets_ok,
               CAST(count(*) FILTER (WHERE NOT ok) AS INTEGER) AS assets_absent,
               coalesce(bool_or(ok AND asset_group = 'metadata' AND feature = 'vad'), false) AS vad_ok,
               list(asset_group || ':' || feature) FILTER (WHERE ok AND asset_group IN ('metadata', 'annotations')) AS keys
        FROM v GROUP BY file_id)
SELECT sel.file_id, sel.group_rank, sel.member_rank,
       CASE WHEN loc.file_id IS NULL THEN 'unknown' WHEN per.vad_ok THEN 'ok' ELSE 'incomplete' END AS status,
       CASE WHEN loc.file_id IS NOT NULL AND loc.label IS NOT NULL AND loc.split IS NOT NULL AND loc.batch_idx IS NOT NULL
                 AND loc.archive_idx IS NOT NULL
            THEN loc.label || '/' || loc.split || '/' || printf('%04d', loc.batch_idx) || '/' || printf('%04d', loc.archive_idx) END AS local_dir,
       coalesce(per.assets_ok, 0) AS assets_ok, coalesce(per.assets_absent, 0) AS assets_absent,
       CASE WHEN loc.file_id IS NULL THEN []::VARCHAR[] ELSE list_sort(list_distinct(list_concat(['id'], coalesce(per.keys, []::VARCHAR[])))) END AS bundle_keys
FROM sel LEFT JOIN loc USING (file_id) LEFT JOIN per USING (file_id)

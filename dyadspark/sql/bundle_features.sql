WITH k AS (SELECT from_json(keys_json, '["VARCHAR"]') AS l FROM key_lists WHERE list_name = 'single_ids'),
e AS (SELECT CAST(i AS INTEGER) AS pos, l[i + 1] AS key FROM (SELECT unnest(range(len(l))) AS i, l FROM k)),
w AS (SELECT DISTINCT key AS file_id FROM e WHERE key IS NOT NULL),
loc AS (SELECT file_id, arg_min_null(label, row_ord) AS label, arg_min_null(split, row_ord) AS split,
            arg_min_null(batch_idx, row_ord) AS batch_idx, arg_min_null(archive_idx, row_ord) AS archive_idx
            FROM filelist GROUP BY file_id),
found AS (SELECT w.file_id, loc.label, loc.split FROM w JOIN loc ON loc.file_id = w.file_id),
t AS (SELECT found.file_id, r.asset_group || ':' || r.feature AS name, o.size_bytes
      FROM found CROSS JOIN asset_registry r
      JOIN remote_objects o ON o.object_key = found.label || '/' || found.split || '/' || r.asset_group || '/'
                                              || r.feature || '/' || found.file_id || '.' || r.ext
      WHERE r.asset_group IN ('smplh', 'boxes_and_keypoints', 'movement', 'movement_v4') AND r.feature IS NOT NULL)
SELECT found.file_id, coalesce(list_sort(list(t.name) FILTER (WHERE t.name IS NOT NULL)), []::VARCHAR[]) AS tensors,
       CAST(count(t.name) AS INTEGER) AS n_tensors, CAST(coalesce(sum(t.size_bytes), 0) AS BIGINT) AS total_bytes
FROM found LEFT JOIN t USING (file_id) GROUP BY found.file_id

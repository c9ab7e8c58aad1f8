WITH k AS (SELECT from_json(keys_json, '["VARCHAR"]') AS l FROM key_lists WHERE list_name = 'all_sessions'),
e AS (SELECT CAST(i AS INTEGER) AS pos, l[i + 1] AS key FROM (SELECT unnest(range(len(l))) AS i, l FROM k)),
m AS (SELECT e.pos, e.key, f.file_id, f.row_ord FROM e JOIN filelist f
      ON f.label = 'improvised' AND f.split = 'dev' AND starts_with(f.file_id, e.key || '_'))
SELECT row_number() OVER (ORDER BY pos, row_ord) - 1 AS work_pos, key AS group_key, file_id FROM m

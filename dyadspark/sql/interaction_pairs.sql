WITH k AS (SELECT from_json(keys_json, '["VARCHAR"]') AS l FROM key_lists WHERE list_name = 'pair_keys'),
e AS (SELECT CAST(i AS INTEGER) AS pos, l[i + 1] AS key FROM (SELECT unnest(range(len(l))) AS i, l FROM k)),
fk AS (SELECT key, min(pos) AS first_pos FROM e GROUP BY key),
m AS (SELECT fk.key, fk.first_pos, f.file_id, f.row_ord FROM fk JOIN filelist f
      ON f.label = 'improvised' AND f.split = 'dev' AND starts_with(f.file_id, fk.key || '_')),
q AS (SELECT key, first_pos FROM m GROUP BY key, first_pos HAVING count(*) >= 2),
r AS (SELECT key, CAST(row_number() OVER (ORDER BY first_pos) - 1 AS INTEGER) AS group_rank FROM q),
t AS (SELECT key, file_id, CAST(row_number() OVER (PARTITION BY key ORDER BY row_ord) - 1 AS INTEGER) AS member_rank FROM m)
SELECT r.key AS group_key, r.group_rank, t.member_rank, t.file_id
FROM r JOIN t USING (key) WHERE r.group_rank < 1 AND t.member_rank < 2

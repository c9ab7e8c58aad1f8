WITH lines AS (SELECT file_id, row_ord, regexp_extract(file_id, '^(V[0-9]+_S[0-9]+_I[0-9]+)_', 1) AS ikey,
                 regexp_extract(file_id, '^(V[0-9]+_S[0-9]+)_', 1) AS skey
          FROM filelist WHERE label = 'improvised' AND split = 'dev'
            AND (starts_with(file_id, 'V00') OR starts_with(file_id, 'V01')) AND regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([0-9]+)')),
pop AS (SELECT ikey AS key FROM lines GROUP BY ikey HAVING count(*) >= 2),
d AS (SELECT key, row_number() OVER (ORDER BY md5('42:' || key), key) - 1 AS g FROM pop),
m AS (SELECT ikey AS key, file_id, row_number() OVER (PARTITION BY ikey ORDER BY row_ord) - 1 AS r FROM lines)
SELECT d.key AS group_key, CAST(d.g AS INTEGER) AS group_rank, CAST(m.r AS INTEGER) AS member_rank, m.file_id
FROM d JOIN m USING (key) WHERE d.g < 1 AND m.r < 2

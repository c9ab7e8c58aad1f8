WITH pop AS (
  SELECT file_id, CAST(row_ord AS VARCHAR) || ':' || file_id AS k FROM filelist
  WHERE label = 'improvised' AND split = 'dev' AND (starts_with(file_id, 'V00') OR starts_with(file_id, 'V01'))),
d AS (SELECT file_id, row_number() OVER (ORDER BY md5('42:' || k), k) - 1 AS r FROM pop)
SELECT NULL::VARCHAR AS group_key, 0 AS group_rank, CAST(r AS INTEGER) AS member_rank, file_id FROM d WHERE r < 1

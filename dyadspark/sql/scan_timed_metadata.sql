WITH d AS (
  SELECT regexp_extract(object_key, '^[^/]+/[^/]+/metadata/([^/]+)/([^/]+)\.jsonl$', 2) AS file_id,
         regexp_extract(object_key, '^[^/]+/[^/]+/metadata/([^/]+)/([^/]+)\.jsonl$', 1) AS kind,
         list_filter(list_transform(string_split(body, chr(10)), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(11) || chr(12))),
                     lambda x: x <> '') AS lines
  FROM metadata_docs WHERE regexp_matches(object_key, '^[^/]+/[^/]+/metadata/([^/]+)/([^/]+)\.jsonl$')),
l AS (SELECT file_id, kind, CAST(i AS INTEGER) AS line_no, lines[i + 1] AS line
      FROM (SELECT file_id, kind, lines, unnest(range(len(lines))) AS i FROM d)),
g AS (SELECT *, CASE WHEN json_valid(line) THEN line ELSE 'null' END AS j FROM l),
v AS (SELECT *, json_type(j) = 'OBJECT' AS is_obj FROM g),
w AS (SELECT *, is_obj AND TRY_CAST(json_extract(CASE WHEN is_obj THEN j ELSE '{}' END, '$.start') AS DOUBLE) IS NOT NULL
                        AND TRY_CAST(json_extract(CASE WHEN is_obj THEN j ELSE '{}' END, '$.end') AS DOUBLE) IS NOT NULL AS valid FROM v)
SELECT file_id, kind, line_no,
       CASE WHEN valid THEN TRY_CAST(json_extract(j, '$.start') AS DOUBLE) END AS start,
       CASE WHEN valid THEN TRY_CAST(json_extract(j, '$.end') AS DOUBLE) END AS "end",
       CASE WHEN valid AND kind = 'vad' THEN TRY_CAST(json_extract(j, '$.is_speech') AS BOOLEAN) END AS is_speech,
       CASE WHEN valid AND kind <> 'vad' THEN json_extract_string(j, '$.text') END AS text,
       valid
FROM w

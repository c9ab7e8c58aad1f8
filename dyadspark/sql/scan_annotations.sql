SELECT regexp_extract(object_key, '^[^/]+/[^/]+/annotations/([^/]+)/([^/]+)\.json$', 2) AS file_id,
       regexp_extract(object_key, '^[^/]+/[^/]+/annotations/([^/]+)/([^/]+)\.json$', 1) AS type,
       body AS raw, coalesce(json_valid(body), false) AS valid
FROM metadata_docs WHERE regexp_matches(object_key, '^[^/]+/[^/]+/annotations/([^/]+)/([^/]+)\.json$')

WITH fl AS (SELECT CASE WHEN file_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE file_id END AS file_id, CASE WHEN label IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE label END AS label FROM filelist),
g AS (SELECT regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([\pL\pN_]+)', 1) AS vendor_id, regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([\pL\pN_]+)', 2) AS session_id,
             regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([\pL\pN_]+)', 3) AS interaction_id,
             list_sort(list_distinct(list(regexp_extract(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([\pL\pN_]+)', 4)))) AS participant_ids,
             coalesce(array_to_string(list_sort(list_distinct(list(label))), '|'), '') AS label
      FROM fl WHERE regexp_matches(file_id, '^V([0-9]+)_S([0-9]+)_I([0-9]+)_P([\pL\pN_]+)') GROUP BY 1, 2, 3),
rel AS (SELECT regexp_replace(CASE WHEN vendor_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vendor_id END, '^V', '') AS vendor_id, CASE WHEN session_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE session_id END AS session_id,
               CASE WHEN relationship IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE relationship END AS relationship, CASE WHEN relationship_detail IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE relationship_detail END AS relationship_detail FROM relationships),
pr AS (SELECT CASE WHEN prompt_hash IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE prompt_hash END AS prompt_hash, CASE WHEN ipc_a IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ipc_a END AS ipc_a, CASE WHEN ipc_b IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ipc_b END AS ipc_b,
              CASE WHEN interaction_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE interaction_type END AS interaction_type, CASE WHEN cgst IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cgst END AS cgst, CASE WHEN prompt_text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE prompt_text END AS prompt_text FROM prompts),
pp AS (SELECT regexp_replace(CASE WHEN vendor_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vendor_id END, '^V', '') AS vendor_id, CASE WHEN participant_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE participant_id END AS participant_id,
              CASE WHEN extraversion_raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE extraversion_raw END AS e, CASE WHEN agreeableness_raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE agreeableness_raw END AS a, CASE WHEN conscientiousness_raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE conscientiousness_raw END AS c,
              CASE WHEN neuroticism_raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE neuroticism_raw END AS n, CASE WHEN openness_raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE openness_raw END AS o FROM participants),
it AS (SELECT g.vendor_id, g.session_id, g.interaction_id, g.participant_ids, g.participant_ids[1] AS participant_1_id,
              g.participant_ids[2] AS participant_2_id, g.label, rel.relationship, rel.relationship_detail,
              pr.ipc_a, pr.ipc_b, pr.interaction_type, pr.cgst, pr.prompt_text,
              p1.e AS participant_1_extraversion_raw, p1.a AS participant_1_agreeableness_raw,
              p1.c AS participant_1_conscientiousness_raw, p1.n AS participant_1_neuroticism_raw,
              p1.o AS participant_1_openness_raw,
              p2.e AS participant_2_extraversion_raw, p2.a AS participant_2_agreeableness_raw,
              p2.c AS participant_2_conscientiousness_raw, p2.n AS participant_2_neuroticism_raw,
              p2.o AS participant_2_openness_raw
       FROM g LEFT JOIN rel ON rel.vendor_id = g.vendor_id AND rel.session_id = g.session_id
              LEFT JOIN pr ON pr.prompt_hash = g.interaction_id
              LEFT JOIN pp p1 ON p1.vendor_id = g.vendor_id AND p1.participant_id = g.participant_ids[1]
              LEFT JOIN pp p2 ON p2.vendor_id = g.vendor_id AND p2.participant_id = g.participant_ids[2]),
c AS (SELECT CASE WHEN vendor_id IN ('Undisclosed', '') THEN NULL ELSE vendor_id END AS vendor_id, CASE WHEN session_id IN ('Undisclosed', '') THEN NULL ELSE session_id END AS session_id, CASE WHEN interaction_id IN ('Undisclosed', '') THEN NULL ELSE interaction_id END AS interaction_id, CASE WHEN participant_1_id IN ('Undisclosed', '') THEN NULL ELSE participant_1_id END AS participant_1_id, CASE WHEN participant_2_id IN ('Undisclosed', '') THEN NULL ELSE participant_2_id END AS participant_2_id,
              CASE WHEN label IN ('Undisclosed', '') THEN NULL ELSE label END AS label, CASE WHEN relationship IN ('Undisclosed', '') THEN NULL ELSE relationship END AS relationship, CASE WHEN relationship_detail IN ('Undisclosed', '') THEN NULL ELSE relationship_detail END AS relationship_detail, CASE WHEN interaction_type IN ('Undisclosed', '') THEN NULL ELSE interaction_type END AS interaction_type,
              CASE WHEN participant_1_extraversion_raw IN ('Undisclosed', '') THEN NULL ELSE participant_1_extraversion_raw END AS participant_1_extraversion_raw, CASE WHEN participant_1_agreeableness_raw IN ('Undisclosed', '') THEN NULL ELSE participant_1_agreeableness_raw END AS participant_1_agreeableness_raw, CASE WHEN participant_1_conscientiousness_raw IN ('Undisclosed', '') THEN NULL ELSE participant_1_conscientiousness_raw END AS participant_1_conscientiousness_raw,
              CASE WHEN participant_1_neuroticism_raw IN ('Undisclosed', '') THEN NULL ELSE participant_1_neuroticism_raw END AS participant_1_neuroticism_raw, CASE WHEN participant_1_openness_raw IN ('Undisclosed', '') THEN NULL ELSE participant_1_openness_raw END AS participant_1_openness_raw,
              CASE WHEN participant_2_extraversion_raw IN ('Undisclosed', '') THEN NULL ELSE participant_2_extraversion_raw END AS participant_2_extraversion_raw, CASE WHEN participant_2_agreeableness_raw IN ('Undisclosed', '') THEN NULL ELSE participant_2_agreeableness_raw END AS participant_2_agreeableness_raw, CASE WHEN participant_2_conscientiousness_raw IN ('Undisclosed', '') THEN NULL ELSE participant_2_conscientiousness_raw END AS participant_2_conscientiousness_raw,
              CASE WHEN participant_2_neuroticism_raw IN ('Undisclosed', '') THEN NULL ELSE participant_2_neuroticism_raw END AS participant_2_neuroticism_raw, CASE WHEN participant_2_openness_raw IN ('Undisclosed', '') THEN NULL ELSE participant_2_openness_raw END AS participant_2_openness_raw FROM it),
co AS (SELECT * FROM c WHERE label = 'naturalistic' AND interaction_type = 'ipc_conversation' AND relationship IS NOT NULL),
keys AS (SELECT DISTINCT 'V' || CASE WHEN length(vendor_id) >= 2 THEN vendor_id ELSE lpad(vendor_id, 2, '0') END || '_S' || CASE WHEN length(session_id) >= 4 THEN session_id ELSE lpad(session_id, 4, '0') END AS session_key
FROM co WHERE (CAST(participant_1_extraversion_raw IS NOT NULL AS INTEGER) + CAST(participant_1_agreeableness_raw IS NOT NULL AS INTEGER)
 + CAST(participant_1_conscientiousness_raw IS NOT NULL AS INTEGER) + CAST(participant_1_neuroticism_raw IS NOT NULL AS INTEGER)
 + CAST(participant_1_openness_raw IS NOT NULL AS INTEGER) + CAST(participant_2_extraversion_raw IS NOT NULL AS INTEGER)
 + CAST(participant_2_agreeableness_raw IS NOT NULL AS INTEGER) + CAST(participant_2_conscientiousness_raw IS NOT NULL AS INTEGER)
 + CAST(participant_2_neuroticism_raw IS NOT NULL AS INTEGER) + CAST(participant_2_openness_raw IS NOT NULL AS INTEGER)) = 10 AND vendor_id IS NOT NULL AND session_id IS NOT NULL),
lines AS (SELECT keys.session_key, f.file_id, f.label, f.split, f.row_ord
          FROM keys JOIN filelist f ON starts_with(f.file_id, keys.session_key || '_')),
loc AS (SELECT session_key, file_id, arg_min_null(label, row_ord) AS label, arg_min_null(split, row_ord) AS split
        FROM lines GROUP BY session_key, file_id),
a AS (SELECT loc.session_key, loc.file_id,
             CASE WHEN loc.label IS NOT NULL AND loc.split IS NOT NULL THEN CASE WHEN r.feature IS NULL
                  THEN concat_ws('/', loc.label, loc.split, r.asset_group, loc.file_id || '.' || r.ext)
                  ELSE concat_ws('/', loc.label, loc.split, r.asset_group, r.feature, loc.file_id || '.' || r.ext) END END AS object_key
      FROM loc CROSS JOIN asset_registry r WHERE r.asset_group IN ('audio', 'metadata')),
j AS (SELECT a.session_key, a.file_id, o.size_bytes FROM a LEFT JOIN remote_objects o USING (object_key))
SELECT keys.session_key, count(DISTINCT j.file_id) AS n_recordings, count(j.size_bytes) AS n_objects,
       count(j.file_id) - count(j.size_bytes) AS n_missing, CAST(coalesce(sum(j.size_bytes), 0) AS BIGINT) AS total_bytes
FROM keys LEFT JOIN j USING (session_key) GROUP BY keys.session_key

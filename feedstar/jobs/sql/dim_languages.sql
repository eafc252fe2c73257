-- Latest staged English name per language code; ties: smallest name, NULL last.
SELECT language_iso_code, language_name FROM (
  SELECT *, row_number() OVER (PARTITION BY language_iso_code ORDER BY ingestion_ts DESC, language_name ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM (SELECT
       CASE WHEN json_type(el, '$.iso_639_1') = 'VARCHAR' THEN json_extract_string(el, '$.iso_639_1') END AS language_iso_code,
       CASE WHEN json_type(el, '$.english_name') = 'VARCHAR' THEN json_extract_string(el, '$.english_name') END AS language_name,
       ingestion_ts
FROM (SELECT ingestion_ts, unnest(CASE WHEN json_type(CAST(raw_languages AS JSON)) = 'ARRAY'
                                       THEN CAST(CAST(raw_languages AS JSON) AS JSON[]) END) AS el
      FROM language_lists))) WHERE language_iso_code IS NOT NULL) WHERE rn = 1

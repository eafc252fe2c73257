-- Every element of each root-array language list with its position.
SELECT source_file, ingestion_ts, pos,
       CASE WHEN json_type(el, '$.iso_639_1') = 'VARCHAR' THEN json_extract_string(el, '$.iso_639_1') END AS iso_639_1,
       CASE WHEN json_type(el, '$.english_name') = 'VARCHAR' THEN json_extract_string(el, '$.english_name') END AS english_name,
       CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS native_name
FROM (SELECT source_file, ingestion_ts, unnest(arr) AS el, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos
      FROM (SELECT source_file, ingestion_ts,
                   CASE WHEN json_type(CAST(raw_languages AS JSON)) = 'ARRAY'
                        THEN CAST(CAST(raw_languages AS JSON) AS JSON[]) END AS arr
            FROM language_lists))

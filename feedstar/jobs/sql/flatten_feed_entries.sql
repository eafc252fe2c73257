-- Every results element with its position and the page's lineage.
SELECT source_file, ingestion_ts, page, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS movie_id
FROM (SELECT source_file, ingestion_ts,
       CASE WHEN json_type(doc, '$.page') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.page') AS BIGINT) END AS page,
       pos, el
FROM (SELECT source_file, ingestion_ts, doc,
             unnest(arr) AS el, generate_subscripts(arr, 1) - 1 AS pos
      FROM (SELECT source_file, ingestion_ts, CAST(raw_movies AS JSON) AS doc,
                   CASE WHEN json_type(CAST(raw_movies AS JSON), '$.results') = 'ARRAY'
                        THEN CAST(json_extract(CAST(raw_movies AS JSON), '$.results') AS JSON[]) END AS arr
            FROM feed_pages)))

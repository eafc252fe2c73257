-- Per entry key and JSON type: entries holding it, and entries lacking the key.
WITH objs AS (SELECT row_number() OVER () AS entry, el FROM (
               SELECT unnest(CASE WHEN json_type(CAST(raw_movies AS JSON), '$.results') = 'ARRAY'
                                  THEN CAST(json_extract(CAST(raw_movies AS JSON), '$.results') AS JSON[]) END) AS el
               FROM feed_pages) WHERE json_type(el) = 'OBJECT'),
members AS (SELECT entry, k AS field,
                   CASE json_type(el, '$."' || k || '"') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                        ELSE 'number' END AS json_type
            FROM (SELECT entry, el, unnest(json_keys(el)) AS k FROM objs)),
counts AS (SELECT field, json_type, count(*) AS n_entries FROM members GROUP BY ALL)
SELECT field, json_type, n_entries,
       (SELECT count(*) FROM objs) - sum(n_entries) OVER (PARTITION BY field) AS n_missing
FROM counts

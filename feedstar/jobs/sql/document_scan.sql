-- Per landed .json object: the JSON type of its single document and the items at its root.
SELECT object_key,
       CASE WHEN ok THEN CASE json_type(doc) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                                             WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                                             WHEN 'NULL' THEN 'null' ELSE 'number' END END AS json_type,
       CASE WHEN ok AND json_type(doc) = 'ARRAY' THEN CAST(json_array_length(doc) AS BIGINT)
            WHEN ok AND json_type(doc) = 'OBJECT' THEN CAST(len(json_keys(doc)) AS BIGINT) END AS n_items
FROM (SELECT object_key, coalesce(json_valid(body), false) AS ok,
             CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
      FROM landing_objects WHERE suffix(object_key, '.json'))

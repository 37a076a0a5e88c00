SELECT shard_id,
    CASE
        WHEN NOT json_valid(body) THEN 'broken'
        WHEN json_type(body) = 'ARRAY' THEN 'array'
        WHEN json_type(body, 'data') = 'ARRAY' THEN 'envelope'
        ELSE 'no_data'
    END AS shape,
    CASE shape
        WHEN 'array' THEN json_extract(body, '$[*]')
        WHEN 'envelope' THEN json_extract(body, '$.data[*]')
    END AS elements
FROM snapshot_shards

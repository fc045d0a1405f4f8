SELECT
    file_id,
    list_filter(expected, lambda name: NOT list_contains(header, name)) AS absent,
    list_filter(header, lambda name, i: NOT list_contains(expected, name) AND list_position(header, name) = i)
        AS extra,
    len(absent) + len(extra) = 0 AS same_set
FROM {{file_headers}}
WHERE header <> expected

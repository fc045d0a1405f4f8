-- The last value of each key in each request.
WITH members AS (
    SELECT request_id, member.key AS field_name, member.type AS kind, member.value ->> '$' AS given
    FROM {{request_bodies}}, json_each(body) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY request_id, member.key)
)
SELECT *, {{number_in_text given}} AS x FROM members

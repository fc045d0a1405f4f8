coalesce(regexp_full_match({{input}}, '[0-9]{4}-[A-Z]{5}'), false)

-- Whether a text is null, empty or only ASCII white space.
coalesce(regexp_full_match({{input}}, '[ \t-\r]*'), true)

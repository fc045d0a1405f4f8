-- The finite decimal numeral in a text, or null.
CASE
    WHEN regexp_full_match({{input}}, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
        AND isfinite(try_cast({{input}} AS DOUBLE))
    THEN try_cast({{input}} AS DOUBLE)
END

WITH extract_rows AS {{finite_rows subscribers}}
SELECT * FROM {{raw_cells extract_rows}}

-- The cells of every line of the source files.
SELECT *, [if(cell LIKE '"%',
              replace(regexp_extract(cell, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                  || regexp_extract(cell, '^"((?:[^"]|"")*)"?(.*)', 2),
              cell)
           FOR cell IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS cells
FROM source_csv_lines

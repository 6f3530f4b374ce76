-- Where each source file has the 15 columns, and which of them it lacks.
SELECT file_name,
       [len(cells) + 1 - list_position(list_reverse(cells), name) FOR name IN names] AS places,
       [name FOR name IN names IF NOT list_contains(cells, name)] AS lacks
FROM source_cells,
     (SELECT ['User', 'Card', 'Year', 'Month', 'Day', 'Time', 'Amount', 'Use Chip', 'Merchant Name',
              'Merchant City', 'Merchant State', 'Zip', 'MCC', 'Errors?', 'Is Fraud?'] AS names)
WHERE line_no = 0

-- Every line of every price download as cells, beside the column names with their ticker.
WITH split AS (
    SELECT file_id, ticker, csv_text, regexp_split_to_array(coalesce(csv_text, ''), '\r?\n') AS lines
    FROM price_files
), listed AS (
    SELECT file_id, ticker, csv_text,
           list_transform(string_split(lines[1], ','), lambda name:
               CASE WHEN name IN ('Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume')
                    THEN name || '_' || ticker ELSE name END) AS names,
           unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_no
    FROM split
)
SELECT file_id, ticker, names, line, line_no,
       string_split(line, ',') AS cells,
       TRY_CAST(regexp_extract(cells[list_position(names, 'Date')], '^\d{4}-\d{2}-\d{2}') AS DATE)
           AS trade_date,
       CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
            WHEN NOT list_contains(names, 'Date') THEN 'no_date'
            WHEN NOT list_contains(names, 'Adj Close_' || ticker) THEN 'no_price'
            ELSE 'ok' END AS status
FROM listed

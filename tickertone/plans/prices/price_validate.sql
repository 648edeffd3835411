-- The status, line counts and absent fields of each price download.
-- uses: download_lines
SELECT file_id, ticker, status,
       count(*) FILTER (line_no > 1 AND line <> '') AS n_lines,
       CASE WHEN status = 'ok'
            THEN count(*) FILTER (line_no > 1 AND line <> '' AND trade_date IS NULL) END AS n_bad_dates,
       CASE WHEN status = 'ok' THEN list_filter(
           ['Open', 'High', 'Low', 'Close', 'Volume'],
           lambda field: NOT list_contains(names, field || '_' || ticker)) END AS absent_fields
FROM download_lines
GROUP BY file_id, ticker, status, names

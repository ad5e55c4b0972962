-- Every data line of every feed, with its fields by header name if its shape is good.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
        THEN list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields
    FROM csv_lines
)
SELECT l.feed, l.file_name, l.line_no, h.fields AS names,
    list_transform(l.fields, lambda f: CASE WHEN f NOT IN ('', 'NA', 'NaN', 'null') THEN f END) AS cells,
    coalesce(len(l.fields) = len(h.fields), false) AS well_shaped
FROM split l
LEFT JOIN split h ON h.feed = l.feed AND h.file_name = l.file_name AND h.line_no = 1
WHERE l.line_no > 1 AND l.line_text <> '' AND l.line_text IS DISTINCT FROM h.line_text

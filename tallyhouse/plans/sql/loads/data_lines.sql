-- The data lines of a delivery, split into fields; an empty field is null.
SELECT *, list_transform(string_split(regexp_replace(raw_line, '\r$', ''), ','), lambda f: nullif(f, '')) AS fields
FROM feed_lines
WHERE line_no <> 1 AND raw_line NOT IN ('', chr(13))

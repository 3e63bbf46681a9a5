-- The stripped lines of the name files, without their headers.
SELECT list_name, regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name
FROM name_file_lines
WHERE line_no != 1

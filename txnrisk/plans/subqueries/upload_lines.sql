SELECT file_path, line, names, clashes, $fields_of_line AS fields, $numbers_of_fields AS numbers,
       NOT clashes AND coalesce(len(fields) = len(names), false) AS is_good
FROM (SELECT *, ',' AS delimiter, '"' AS quote FROM landing_lines WHERE line_no > 1)
JOIN ($upload_headers) USING (file_path)
WHERE trim(line, ' ') != '' AND ltrim(line, chr(65279)) != header

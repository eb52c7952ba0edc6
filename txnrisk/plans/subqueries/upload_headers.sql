SELECT file_path, line AS header,
       list_transform($fields_of_line, lambda f: lower(trim(f, ' '))) AS names,
       len(list_distinct(names)) < len(names) AS clashes
FROM (SELECT file_path, ltrim(line, chr(65279)) AS line, ',' AS delimiter, '"' AS quote
      FROM landing_lines WHERE line_no = 1)

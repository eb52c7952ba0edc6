SELECT manifest_id, numbers[2] AS amount, numbers[3] AS class, numbers[4] AS prediction
FROM (SELECT manifest_id, $fields_of_line AS fields, $numbers_of_fields AS numbers
      FROM selected_files JOIN export_lines USING (file_path)
      WHERE NOT (has_header AND line_no = 1))
WHERE len(fields) = 4

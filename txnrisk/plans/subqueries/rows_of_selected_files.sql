SELECT manifest_id, file_path, numbers[1] AS time_seconds, numbers[2] AS amount,
       numbers[3] AS class, numbers[4] AS prediction
FROM (SELECT manifest_id, file_path, $fields_of_line AS fields, $numbers_of_fields AS numbers
      FROM selected_files
      JOIN export_lines USING (file_path)
      JOIN (SELECT file_path, line AS header FROM export_lines WHERE line_no = 1) USING (file_path)
      WHERE NOT (has_header AND line = header))
WHERE len(fields) = 4

SELECT file_path, count(*) AS loaded_rows,
       count(*) FILTER (numbers[list_position(names, 'class')] = 1) AS frauds,
       coalesce(sum(numbers[list_position(names, 'amount')]), 0) AS amount_total
FROM ($upload_lines)
WHERE is_good
GROUP BY file_path

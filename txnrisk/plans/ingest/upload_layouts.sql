SELECT names, count(*) AS files, min(file_path) AS example,
       CASE WHEN clashes THEN 'rejected'
            WHEN list_has_all(names, $raw_names) THEN 'ok'
            ELSE 'incomplete' END AS status
FROM ($upload_headers)
GROUP BY names, clashes

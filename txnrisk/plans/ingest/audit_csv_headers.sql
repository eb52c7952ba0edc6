SELECT file_path, names,
       list_sort(list_filter($raw_names, lambda n: NOT list_contains(names, n))) AS missing,
       list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains($raw_names, n)))) AS extra,
       list_sort(list_distinct(
           list_filter(names, lambda n: len(list_filter(names, lambda m: m = n)) > 1))) AS clashing,
       CASE WHEN clashes THEN 'rejected' WHEN len(missing) > 0 THEN 'incomplete' ELSE 'ok' END AS status
FROM ($upload_headers)

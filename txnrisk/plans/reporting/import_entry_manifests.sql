WITH selected_files AS ($entry_files)
$rows_of_selected_files

SELECT file_path, n[1] AS time_seconds,
       n[2] AS v1, n[3] AS v2, n[4] AS v3, n[5] AS v4, n[6] AS v5, n[7] AS v6, n[8] AS v7,
       n[9] AS v8, n[10] AS v9, n[11] AS v10, n[12] AS v11, n[13] AS v12, n[14] AS v13,
       n[15] AS v14, n[16] AS v15, n[17] AS v16, n[18] AS v17, n[19] AS v18, n[20] AS v19,
       n[21] AS v20, n[22] AS v21, n[23] AS v22, n[24] AS v23, n[25] AS v24, n[26] AS v25,
       n[27] AS v26, n[28] AS v27, n[29] AS v28, n[30] AS amount, n[31] AS class
FROM (SELECT file_path, list_transform($raw_names, lambda name: numbers[list_position(names, name)]) AS n
      FROM ($upload_lines)
      WHERE is_good)

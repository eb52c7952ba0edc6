SELECT manifest_id, run_id, txn_id, time_seconds, amount, class, prediction
FROM (SELECT DISTINCT manifest_id, run_id
      FROM ($manifest_prefixes) JOIN model_runs ON starts_with(output_folder, prefix)
      WHERE format = 'parquet')
JOIN run_predictions USING (run_id)

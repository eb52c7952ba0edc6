SELECT run_id, time_seconds, amount, class, prediction FROM run_predictions

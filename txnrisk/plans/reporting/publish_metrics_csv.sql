SELECT run_id,
       unnest(['Accuracy', 'Total Transactions Processed', 'Actual Frauds in Test Set',
               'Frauds Correctly Detected', 'Precision_Estimate', 'Recall_Estimate']) AS metric,
       unnest([100 * correct / nullif(txns, 0), txns, frauds, caught,
               if(caught = 0, 0, 100 * caught / flagged), if(caught = 0, 0, 100 * caught / frauds)]) AS value
FROM ($run_counts)

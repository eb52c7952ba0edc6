if(tp = 0, 0, 100 * tp / (tp + fp)) AS precision_pct,
if(tp = 0, 0, 100 * tp / (tp + fn)) AS recall_pct

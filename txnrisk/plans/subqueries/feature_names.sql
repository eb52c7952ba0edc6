list_transform(range(1, 29), lambda n: 'v' || n) || ['amount', 'amount_log', 'time_seconds',
'is_weekend_approx']

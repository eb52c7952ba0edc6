SELECT * FROM ($txn_vectors) WHERE len(list_filter(features, lambda x: NOT isnan(x))) = 32

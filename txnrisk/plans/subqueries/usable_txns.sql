SELECT *,
       if(('0x' || left(md5('42:' || txn_id), 8))::BIGINT % 100 >= 80, 'test', 'train') AS split
FROM ($txn_vectors)
WHERE class IN (0, 1) AND len(list_filter(features, lambda x: isfinite(x))) = 32

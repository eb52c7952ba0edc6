if((length(line) - length(replace(line, quote, ''))) % 2 = 0,
   list_transform(
       regexp_extract_all(
           line || delimiter,
           replace(replace('((?:[^DQ]|Q[^Q]*Q)*)[D]', 'D', delimiter), 'Q', quote), 1),
       lambda f: if(trim(f, ' ') LIKE quote || '%' || quote,
                    replace(trim(f, ' ')[2:-2], quote || quote, quote), f)),
   NULL)

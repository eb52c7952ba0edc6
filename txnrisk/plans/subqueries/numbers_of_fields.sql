list_transform(
    fields,
    lambda f: if(regexp_full_match(trim(f, ' '), $decimal_pattern) AND isfinite(TRY_CAST(f AS DOUBLE)),
                 TRY_CAST(f AS DOUBLE), NULL))

SELECT product_id, if(isfinite(changed_at), changed_at, NULL) AS valid_from,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_to, name, price
FROM (
    SELECT * FROM product_state
    QUALIFY (is_present, name, price) IS DISTINCT FROM
            lag((is_present, name, price)) OVER (PARTITION BY product_id ORDER BY changed_at)
)
QUALIFY is_present

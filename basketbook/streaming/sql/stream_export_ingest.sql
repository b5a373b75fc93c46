SELECT line_id, source_table, try_cast(fields[1] AS BIGINT) AS actor_id,
       try_cast(fields[2] AS BIGINT) AS order_id, nullif(fields[3], '') AS action,
       try_cast(fields[4] AS TIMESTAMP) AS time
FROM (SELECT *, string_split(line, ',') AS fields FROM export_lines)
WHERE source_table IN ('user_actions', 'courier_actions')
  AND regexp_full_match(line, '[0-9]{0,18},[0-9]{0,18},[^,]*,([0-9: -]{19})?')
  AND coalesce(time::VARCHAR, '') = fields[4]

SELECT line_id, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS pos, unnest(pieces) AS word
FROM (SELECT line_id, regexp_split_to_array(line, '[^a-zA-Z<>^|]+') AS pieces FROM text_lines) t

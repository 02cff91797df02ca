SELECT DISTINCT run_id, unnest(string_split(line, ' ')) AS term
FROM report_lines
WHERE NOT contains(line, ':')

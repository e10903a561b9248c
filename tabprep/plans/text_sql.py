"""DuckDB SQL stating what the text and CSV-line jobs return, used to test them."""

# Words of a line, split on U+0020 with the JVM's String.split rules.
_WORDS = """CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WORDS}) AS word FROM text_lines) t
GROUP BY word ORDER BY count DESC, word COLLATE "binary"
"""

TOP_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WORDS}) AS word FROM text_lines) t
GROUP BY word ORDER BY count DESC, word COLLATE "binary" LIMIT 20
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_path, word, count(*) AS count FROM (SELECT file_path, unnest({_WORDS}) AS word FROM text_lines) t
GROUP BY file_path, word
"""

EXACT_DISTINCT_WORDS_SQL = f"""
SELECT count(DISTINCT word) AS distinct_words, count(*) AS total_words
FROM (SELECT unnest({_WORDS}) AS word FROM text_lines) t
"""

FILE_LINE_STATS_SQL = f"""
SELECT file_path, count(*) AS lines,
  count(*) FILTER (WHERE value = '') AS empty_lines,
  count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '[ \\t\\r\\f\\x0B]+')) AS blank_lines,
  sum(length(value)) AS chars, CAST(max(length(value)) AS INTEGER) AS max_line_chars,
  sum(len(list_filter({_WORDS}, lambda w: w <> ''))) AS words,
  count(*) - count(DISTINCT (line_no, value)) AS repeated_rows
FROM text_lines GROUP BY file_path
"""

CSV_HEADER_ROWS_SQL = """
SELECT l.file_path, l.line_no, l.line_no = f.first_no AS first_line
FROM campaign_csv_lines l JOIN (SELECT file_path, min(line_no) AS first_no FROM campaign_csv_lines GROUP BY 1) f
  ON l.file_path = f.file_path
WHERE regexp_replace(l.value, '\\r$', '') =
  'project_id,name,desc,goal,keywords,disable_communication,country,currency,deadline,state_changed_at,created_at,launched_at,backers_count,final_status'
"""

CSV_FIELD_COUNT_CHECK_SQL = """
SELECT file_path, line_no, field_count FROM (
  SELECT file_path, line_no,
    CAST(len(string_split(regexp_replace(regexp_replace(v, '\\r$', ''), '(^|,)"([^"\\\\]|\\\\.)*("|$)', '\\1', 'g'), ','))
         AS INTEGER) AS field_count
  FROM (SELECT file_path, line_no, regexp_replace(value, '"{2,}', ' ', 'g') AS v FROM campaign_csv_lines) r
  WHERE v <> '') t
WHERE field_count <> 14
"""

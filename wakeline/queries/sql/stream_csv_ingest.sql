-- uses: parsed_lines
SELECT * EXCLUDE (loaded, line_text, problem) FROM parsed_lines WHERE loaded

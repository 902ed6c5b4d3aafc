-- uses: parsed_lines
SELECT * EXCLUDE (file_name, loaded, line_text, problem) FROM parsed_lines WHERE loaded

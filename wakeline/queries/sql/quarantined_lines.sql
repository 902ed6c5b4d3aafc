-- uses: parsed_lines
SELECT file_name, line_text, problem FROM parsed_lines WHERE NOT loaded

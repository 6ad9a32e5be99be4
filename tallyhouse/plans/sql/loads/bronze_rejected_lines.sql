SELECT file_name, line_no, feed, reason, raw_line FROM judged_lines WHERE reason IS NOT NULL

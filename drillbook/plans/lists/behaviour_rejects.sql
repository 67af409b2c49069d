-- uses: checked_lines
SELECT category, line, reason FROM checked_lines WHERE reason IS NOT NULL

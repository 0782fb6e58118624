-- The request lines that can be sent.
SELECT * FROM ({{classified_lines}}) WHERE line_class = 'valid'

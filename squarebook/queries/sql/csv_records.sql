-- uses: csv_fields
SELECT r.*, coalesce(len(r.fields) = len(h.fields), false) AS well_formed,
       map_from_entries([(name, r.fields[list_position(h.fields, name)]) FOR name IN list_distinct(h.fields)]) AS cell
FROM csv_fields r LEFT JOIN (SELECT * FROM csv_fields WHERE line_no = 1 AND line <> '') h USING (feed, file_name)
WHERE r.line_no <> 1 AND r.line <> ''

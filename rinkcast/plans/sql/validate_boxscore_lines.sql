WITH {{box}}
SELECT file_name, line_no, line, kind AS reason
FROM box_kind WHERE kind IN ('field_count', 'not_integer')

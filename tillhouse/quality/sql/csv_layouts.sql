-- Each data line split at its file's separator, and each header with that file's layout.
SELECT file_path, line_no, is_header, separator, positions,
    [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
     FOR field IN regexp_extract_all(
        separator || line_text,
        replace('[,]("(?:[^"]|"")*"|[^,]*)', ',', separator), 1)] AS own_fields,
    [own_fields[place] FOR place IN positions] AS written
FROM split_lines JOIN (
    SELECT file_path, separator,
        [regexp_replace(lower(name), '[^a-z0-9]', '', 'g')
         FOR name IN regexp_extract_all(
            separator || ltrim(line_text, chr(65279)),
            replace('[,]("(?:[^"]|"")*"|[^,]*)', ',', separator), 1)] AS names,
        [coalesce(list_position(names, titles[1]), list_position(names, titles[-1]), 0)
         FOR titles IN [['orderid'], ['orderdate'], ['region'], ['storeid'], ['product'],
                        ['quantity', 'qty'], ['unitprice', 'price']]] AS positions
    FROM split_lines, unnest([',', ';', chr(9), '|']) WITH ORDINALITY AS choices(separator, choice)
    WHERE is_header
    QUALIFY row_number() OVER (
        PARTITION BY file_path
        ORDER BY len([place FOR place IN positions IF place = 0]), choice) = 1
) USING (file_path)

-- The records of every time clock export as lists of cells. An empty line has no row.
WITH decoded AS (
    -- In ISO-8859-1 a byte is its own code point.
    SELECT file_id, file_kind,
           nullif(upper(regexp_replace(warehouse, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
               AS warehouse,
           array_to_string(
               [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(file_bytes), '..')],
               ''
           ) AS text
    FROM time_exports
), lines AS (
    SELECT file_id, file_kind, warehouse, record_no,
           CASE WHEN file_kind = 'daily_pay' AND regexp_matches(text, '^[^\n]*\t')
                THEN regexp_extract_all(chr(9) || line, '\t((?:"[^"]*")*[^\t]*)', 1)
                ELSE regexp_extract_all(',' || line, ',((?:"[^"]*")*[^,]*)', 1) END AS raw_cells
    FROM decoded,
         unnest(regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+'))
             WITH ORDINALITY l(line, record_no)
)
SELECT file_id, file_kind, warehouse, record_no,
       [if(cell ^@ '"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN raw_cells] AS cells,
       [regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR cell IN cells] AS trimmed
FROM lines

-- Sheet used per RTT workbook (System, else ICB, else Commissioner) and per social-care workbook (T1).
WITH s AS (
    SELECT DISTINCT path, sheet, sheet_index FROM sheet_cells
), ranked AS (
    SELECT path, sheet, sheet_index,
           CASE WHEN contains(path, '/rtt/') THEN CASE sheet WHEN 'System' THEN 0 WHEN 'ICB' THEN 1 WHEN 'Commissioner' THEN 2 END
           END AS r
    FROM s
)
SELECT path, arg_min(sheet, r * 100000 + sheet_index) AS sheet, CAST(arg_min(sheet_index, r * 100000 + sheet_index) AS INTEGER)
           AS sheet_index
FROM ranked WHERE r IS NOT NULL GROUP BY path
UNION ALL
SELECT path, sheet, CAST(min(sheet_index) AS INTEGER) FROM s WHERE contains(path, 'social-care') AND sheet = 'T1'
GROUP BY path, sheet

-- RTT workbooks: month from a 'MonYY' token in the file name, else from the first 'Period:' value; release variant.
WITH r AS (
    SELECT * FROM sheet_cells WHERE contains(path, '/rtt/')
), p AS (
    SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM r
), first_label AS (
    SELECT path, arg_min(struct_pack(sheet := sheet, row := row, col := col),
                         sheet_index * 1000000000 + row * 100000 + col) AS l
    FROM r WHERE text = 'Period:' GROUP BY path
), label_value AS (
    SELECT f.path, c.text AS ptext
    FROM first_label f LEFT JOIN r c ON c.path = f.path AND c.sheet = f.l.sheet AND c.row = f.l.row AND c.col = f.l.col + 1
), t AS (
    SELECT p.path, p.name,
           list_filter(regexp_extract_all(p.name, '[A-Z][a-z]{2}[0-9]{2}'),
                       lambda x: substr(x, 1, 3) IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'))[1]
               AS token,
           trim(v.ptext) AS ptext
    FROM p LEFT JOIN label_value v USING (path)
), ym AS (
    SELECT path, name,
           CASE WHEN token IS NOT NULL THEN 2000 + CAST(substr(token, 4, 2) AS INTEGER)
                WHEN regexp_matches(ptext, '^(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}$')
                THEN CAST(regexp_extract(ptext, '([0-9]{4})$', 1) AS INTEGER) END AS year,
           CASE WHEN token IS NOT NULL
                THEN list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], substr(token, 1, 3))
                WHEN regexp_matches(ptext, '^(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}$')
                THEN list_position(['January','February','March','April','May','June','July','August','September',
                                    'October','November','December'], regexp_extract(ptext, '^([A-Za-z]+)', 1)) END AS month
    FROM t
)
SELECT path,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] || lpad(CAST(year % 100 AS VARCHAR), 2, '0')
           AS period,
       CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CASE WHEN contains(name, 'Adjusted') THEN 'Adjusted' WHEN contains(name, 'NonAdmitted') THEN 'NonAdmitted'
            WHEN contains(name, 'Admitted') THEN 'Admitted' END AS variant
FROM ym

-- Year and month carried in each workbook's file name (year falling back to the whole path).
WITH p AS (
    SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM sheet_cells
), y AS (
    SELECT path, name,
           list_filter(list_transform(regexp_extract_all('#' || name || '#', '[^0-9][0-9]{4}[^0-9]'),
                                      lambda s: CAST(substr(s, 2, 4) AS INTEGER)),
                       lambda v: v BETWEEN 1990 AND 2099)[1] AS in_name,
           list_filter(list_transform(regexp_extract_all('#' || path || '#', '[^0-9][0-9]{4}[^0-9]'),
                                      lambda s: CAST(substr(s, 2, 4) AS INTEGER)),
                       lambda v: v BETWEEN 1990 AND 2099)[1] AS in_path,
           lower(regexp_extract(name, '(?i)(january|february|march|april|may|june|july|august|september|october|november|december|jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)', 1)) AS m
    FROM p
)
SELECT path, CAST(coalesce(in_name, in_path) AS INTEGER) AS year,
       CAST(nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], substr(m, 1, 3)), 0)
            AS INTEGER) AS month
FROM y

-- Rows of the first table body of the commissioner-to-care-system page, four cells each.
WITH tr AS (
    SELECT unnest(regexp_extract_all(regexp_extract(html, '(?is)<tbody[^>]*>(.*?)</tbody>', 1),
                                     '(?is)<tr[^>]*>(.*?)</tr>', 1)) AS tr
    FROM web_pages WHERE ends_with(page_url, 'ccg-to-icb')
), td AS (
    SELECT list_transform(regexp_extract_all(tr, '(?is)<td[^>]*>(.*?)</td>', 1),
                          lambda c: trim(regexp_replace(c, '<[^>]*>', '', 'g'))) AS cells
    FROM tr
)
SELECT cells[1] AS ccg_code, cells[2] AS ccg_name, cells[3] AS icb_code, cells[4] AS icb_name FROM td WHERE len(cells) = 4

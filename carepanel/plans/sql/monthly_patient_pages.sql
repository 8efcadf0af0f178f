-- The monthly patient-list link chosen per month: the lone link, else those marked 'Single'.
WITH l AS (
    WITH a AS (
        SELECT page_url, unnest(list_filter(regexp_extract_all(html, '(?is)<a\b[^>]*>.*?</a\s*>'),
                                            lambda x: regexp_matches(x, '(?is)^<a\b[^>]*\bhref\s*='))) AS a
        FROM web_pages
    ), n AS (
        SELECT page_url, a, row_number() OVER (PARTITION BY page_url ORDER BY idx) AS pos FROM (
            SELECT page_url, a, row_number() OVER () AS idx FROM a
        )
    )
    SELECT page_url, CAST(pos AS INTEGER) AS pos,
           coalesce(nullif(regexp_extract(a, '(?is)^<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1), ''),
                    nullif(regexp_extract(a, '(?is)^<a\b[^>]*?\bhref\s*=\s*''([^'']*)''', 1), ''),
                    regexp_extract(a, '(?is)^<a\b[^>]*?\bhref\s*=\s*([^\s>"'']+)', 1)) AS href,
           trim(regexp_replace(regexp_replace(regexp_extract(a, '(?is)^<a\b[^>]*>(.*)</a\s*>$', 1), '<[^>]*>', '', 'g'),
                               '\s+', ' ', 'g')) AS text
    FROM n
), k AS (
    SELECT href, text, regexp_extract_all(text, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}')[-1] AS my FROM l
    WHERE ends_with(page_url, 'gp-registered-patients') AND contains(text, 'Patients Registered at a GP Practice')
), y AS (
    SELECT CAST(regexp_extract(my, '([0-9]{4})$', 1) AS INTEGER) AS year,
           CAST(list_position(['January','February','March','April','May','June','July','August','September','October',
                               'November','December'], regexp_extract(my, '^([A-Za-z]+)', 1)) AS INTEGER) AS month,
           href, text
    FROM k WHERE my IS NOT NULL
)
SELECT year, month, href, text FROM y
QUALIFY count(*) OVER (PARTITION BY year, month) = 1 OR contains(text, 'Single')

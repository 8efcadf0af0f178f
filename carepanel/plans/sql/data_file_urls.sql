-- Absolute links to data files on the stored pages, with their label and lower-case extension.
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
), f AS (
    SELECT *, regexp_extract(href, '^([^?#]*)', 1) AS p FROM l
)
SELECT page_url, pos,
       CASE WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN href
            WHEN starts_with(href, '//') THEN regexp_extract(page_url, '^([A-Za-z][A-Za-z0-9+.-]*):', 1) || ':' || href
            WHEN starts_with(href, '/') THEN regexp_extract(page_url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)', 1) || href
            ELSE regexp_extract(page_url, '^([^?#]*/)', 1) || href END AS url,
       text, lower(regexp_extract(p, '(?i)\.(xlsx|xls|csv|zip)$', 1)) AS extension
FROM f WHERE regexp_matches(p, '(?i)\.(xlsx|xls|csv|zip)$')

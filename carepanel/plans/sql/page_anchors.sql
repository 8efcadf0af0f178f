-- Every anchor with an href on every stored page, in page order, with its tag-free, squished text.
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

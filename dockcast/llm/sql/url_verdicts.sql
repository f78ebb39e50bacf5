WITH urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
),
rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
ruled AS (
    SELECT page_id, rules.host || rules.path AS rule, verdict
    FROM urls JOIN rules
      ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
),
unwanted AS (
    SELECT DISTINCT host
    FROM urls
    WHERE list_has_any(
        regexp_extract_all(host, '[a-z]+'),
        ['adult', 'porn', 'xxx', 'escort', 'casino', 'bets', 'betting', 'poker', 'pills', 'viagra',
         'spam', 'warez', 'ads', 'adserver']
    )
),
listed AS (
    SELECT page_id, arg_max(unwanted.host, length(unwanted.host)) AS listed_host
    FROM urls JOIN unwanted ON ends_with('.' || urls.host, '.' || unwanted.host)
    GROUP BY page_id
)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN listed_host IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       listed_host
FROM urls LEFT JOIN ruled USING (page_id) LEFT JOIN listed USING (page_id)

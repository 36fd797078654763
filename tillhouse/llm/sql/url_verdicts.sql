SELECT page_id, host, path, domain || stem AS rule, coalesce(verdict, 'allow') AS verdict
FROM (SELECT page_id,
             translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
             regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
      FROM pages)
LEFT JOIN (VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
                  ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/'))
    AS rules(verdict, domain, stem)
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, stem)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || stem) DESC) = 1

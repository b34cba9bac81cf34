-- Catalog rows with the stored prefix:base64 digest as lower-case hex.
WITH o AS (SELECT DISTINCT ON (collection, name) * FROM arch_objects),
d AS (SELECT collection || '/' || name AS path, size, CAST(floor(epoch(modify_time)) AS BIGINT) AS mtime,
             CASE WHEN strpos(checksum, ':') > 0
                  THEN regexp_replace(substr(checksum, strpos(checksum, ':') + 1), '[^A-Za-z0-9+/=]', '', 'g') END AS b64
      FROM o)
SELECT path, size, mtime,
       CASE WHEN regexp_matches(b64, '^[A-Za-z0-9+/]*={0,2}$') AND length(b64) % 4 = 0
            THEN nullif(lower(hex(try(from_base64(b64)))), '') END AS sha256
FROM d

-- Objects without a decodable stored digest, with the digest of their bytes.
WITH o AS (SELECT DISTINCT ON (collection, name) * FROM arch_objects),
d AS (SELECT collection || '/' || name AS path, checksum, content,
             CASE WHEN strpos(checksum, ':') > 0
                  THEN regexp_replace(substr(checksum, strpos(checksum, ':') + 1), '[^A-Za-z0-9+/=]', '', 'g') END AS b64
      FROM o)
SELECT path, checksum AS stored, sha256(content) AS sha256 FROM d
WHERE (CASE WHEN regexp_matches(b64, '^[A-Za-z0-9+/]*={0,2}$') AND length(b64) % 4 = 0
            THEN nullif(lower(hex(try(from_base64(b64)))), '') END) IS NULL

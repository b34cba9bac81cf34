-- Objects whose decodable stored digest differs from the SHA-256 of their stored bytes.
WITH o AS (SELECT DISTINCT ON (collection, name) * FROM arch_objects),
d AS (SELECT collection || '/' || name AS path, content,
             CASE WHEN strpos(checksum, ':') > 0
                  THEN regexp_replace(substr(checksum, strpos(checksum, ':') + 1), '[^A-Za-z0-9+/=]', '', 'g') END AS b64
      FROM o),
h AS (SELECT path, sha256(content) AS content_sha256,
             CASE WHEN regexp_matches(b64, '^[A-Za-z0-9+/]*={0,2}$') AND length(b64) % 4 = 0
                  THEN nullif(lower(hex(try(from_base64(b64)))), '') END AS stored_sha256
      FROM d)
SELECT path, stored_sha256, content_sha256 FROM h
WHERE stored_sha256 IS NOT NULL AND stored_sha256 <> content_sha256

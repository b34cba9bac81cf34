-- Lines of text manifests: digest and path split at two spaces, or why the line is bad.
WITH m AS (SELECT manifest_path, dataset, string_split(body, chr(10)) AS pieces
           FROM manifest_files WHERE lower(format) = 'text' AND body IS NOT NULL),
l AS (SELECT manifest_path, dataset, pieces, unnest(generate_series(0, len(pieces) - 1)) AS pos FROM m),
k AS (SELECT manifest_path, dataset, pos, regexp_replace(pieces[pos + 1], '\s+$', '') AS line FROM l
      WHERE NOT (pos = len(pieces) - 1 AND pieces[pos + 1] = '')),
p AS (SELECT *, string_split(line, '  ') AS parts FROM k),
q AS (SELECT manifest_path, dataset, pos,
             len(parts) = 2 AND parts[1] <> '' AND parts[2] <> '' AS ok,
             lower(parts[1]) AS digest,
             regexp_replace(replace(parts[2], '\', '/'), '^(\./)+', '') AS path
      FROM p)
SELECT manifest_path, dataset, pos::BIGINT AS pos,
       CASE WHEN ok THEN path END AS rel_path,
       CASE WHEN ok THEN digest END AS sha256,
       CASE WHEN NOT ok THEN 'bad_line'
            WHEN starts_with(path, '/') OR regexp_matches(path, '(^|/)\.\.(/|$)') THEN 'unsafe_path' END AS error
FROM q

-- File verdicts of the scan_default rules: excludes, then includes in the file's own folder, then the folder verdict.
WITH keys AS (SELECT DISTINCT dataset, rel_path FROM src_entries WHERE NOT is_dir),
r AS (SELECT pos, include, rtrim(dir, '/') AS d, file_regex FROM path_rules WHERE rule_set = 'scan_default'),
fp AS (SELECT f.*, CASE WHEN strpos(f.rel_path, '/') > 0 THEN regexp_extract(f.rel_path, '^(.*)/[^/]*$', 1) ELSE '' END AS parent,
              regexp_extract(f.rel_path, '[^/]*$') AS fname FROM keys f),
dv AS (SELECT fp.dataset, fp.rel_path, r.include,
              row_number() OVER (PARTITION BY fp.dataset, fp.rel_path ORDER BY length(r.d) DESC, r.pos) AS rn
       FROM fp JOIN r ON r.file_regex IS NULL AND (r.d = '' OR fp.parent = r.d OR starts_with(fp.parent, r.d || '/'))),
fm AS (SELECT fp.dataset, fp.rel_path, count(*) AS n_rules, bool_or(NOT r.include) AS has_exclude, bool_or(r.include) AS has_include
       FROM fp JOIN r ON r.file_regex IS NOT NULL AND r.d = fp.parent AND regexp_matches(fp.fname, '(?i)^(?:' || r.file_regex || ')')
       GROUP BY fp.dataset, fp.rel_path),
verdict AS (SELECT fp.*, CASE WHEN fm.has_exclude THEN false WHEN fm.has_include THEN true ELSE coalesce(dv.include, true) END AS included
            FROM fp LEFT JOIN dv ON dv.dataset = fp.dataset AND dv.rel_path = fp.rel_path AND dv.rn = 1
                    LEFT JOIN fm ON fm.dataset = fp.dataset AND fm.rel_path = fp.rel_path)
SELECT dataset, rel_path, included FROM verdict

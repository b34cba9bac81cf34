-- Directory verdicts of the interop_only rules: the deepest covering rule, lowest position first.
WITH r AS (SELECT pos, include, rtrim(dir, '/') AS d FROM path_rules WHERE rule_set = 'interop_only' AND file_regex IS NULL),
dirs AS (SELECT DISTINCT dataset, rel_path FROM src_entries WHERE is_dir AND rel_path <> '.'),
m AS (SELECT dirs.dataset, dirs.rel_path, r.include,
             row_number() OVER (PARTITION BY dirs.dataset, dirs.rel_path ORDER BY length(r.d) DESC, r.pos) AS rn
      FROM dirs JOIN r ON r.d = '' OR dirs.rel_path = r.d OR starts_with(dirs.rel_path, r.d || '/'))
SELECT dirs.dataset, dirs.rel_path, coalesce(m.include, true) AS included
FROM dirs LEFT JOIN m ON m.dataset = dirs.dataset AND m.rel_path = dirs.rel_path AND m.rn = 1

"""Reference SQL for the jobs whose results plain SQL can state.

Each constant is one self-contained query over the raw tables, registered as
views under their own names, written for DuckDB. The tests run it next to the
Spark job of the same name and compare the results row for row. It is a second,
independent statement of the rules (version parsing, scan choice, discovery,
resolution), not the way the jobs run. Jobs that decode YAML manifests have no
entry here, because SQL has no YAML reader.
"""

from __future__ import annotations

# Canonical versions of every scan: per scan its time and row count, with the
# label parsed by the version rule (leading v's and one -SNAPSHOT removed,
# then exactly three runs of digits).
_SCAN_VERSIONS = r"""
per_scan AS (
    SELECT scan_id, distribution, version AS raw, max(listed_at) AS scan_time, count(*) AS files
    FROM tree_files GROUP BY scan_id, distribution, version
),
stripped AS (
    SELECT *, regexp_replace(raw, '^v+', '') AS s FROM per_scan
),
cut AS (
    SELECT *, ends_with(s, '-SNAPSHOT') AS is_snapshot,
           CASE WHEN ends_with(s, '-SNAPSHOT') THEN left(s, length(s) - 9) ELSE s END AS core
    FROM stripped
),
scan_versions AS (
    SELECT scan_id, distribution, scan_time, files, is_snapshot,
           TRY_CAST(split_part(core, '.', 1) AS BIGINT) AS major,
           TRY_CAST(split_part(core, '.', 2) AS BIGINT) AS minor,
           TRY_CAST(split_part(core, '.', 3) AS BIGINT) AS patch
    FROM cut WHERE regexp_full_match(core, '[0-9]+\.[0-9]+\.[0-9]+')
),
labelled AS (
    SELECT *, 'v' || major || '.' || minor || '.' || patch
              || CASE WHEN is_snapshot THEN '-SNAPSHOT' ELSE '' END AS label
    FROM scan_versions WHERE major IS NOT NULL AND minor IS NOT NULL AND patch IS NOT NULL
),
chosen AS (
    SELECT *, count(*) OVER (PARTITION BY distribution, label) AS scans,
           row_number() OVER (PARTITION BY distribution, label ORDER BY scan_time DESC, scan_id DESC) AS pick
    FROM labelled
),
current_scan AS (
    SELECT distribution, label AS version, scan_id, scans, files, is_snapshot, major, minor, patch
    FROM chosen WHERE pick = 1
)"""

# Candidate directories of every scan.
_CANDIDATES = r"""
split_paths AS (
    SELECT scan_id, string_split(path, '/') AS p FROM tree_files
),
candidate_rows AS (
    SELECT scan_id, p[1] || '/' || p[2] AS directory, p[1] AS component_type, 1 AS depth,
           len(p) = 3 AND (p[3] = 'go.mod' OR ends_with(p[3], '.go')) AS go,
           len(p) = 3 AND p[3] = 'metadata.yaml' AS manifest
    FROM split_paths
    WHERE len(p) >= 3 AND p[1] IN ('connector', 'exporter', 'extension', 'processor', 'receiver')
    UNION ALL
    SELECT scan_id, p[1] || '/' || p[2] || '/' || p[3], p[1], 2,
           len(p) = 4 AND (p[4] = 'go.mod' OR ends_with(p[4], '.go')),
           len(p) = 4 AND p[4] = 'metadata.yaml'
    FROM split_paths
    WHERE len(p) >= 4 AND p[1] IN ('connector', 'exporter', 'extension', 'processor', 'receiver')
      AND p[2] IN ('encoding', 'observer', 'storage')
),
candidates AS (
    SELECT scan_id, directory, component_type, CAST(depth AS INTEGER) AS depth,
           bool_or(go) AS has_go, bool_or(manifest) AS has_manifest
    FROM candidate_rows GROUP BY scan_id, directory, component_type, depth
)"""

# Names that are never components at either depth.
_REJECTED = r"""(starts_with({n}, '.') OR starts_with({n}, '_') OR {n} IN ('internal', 'testdata')
     OR ends_with({n}, 'test') OR ends_with({n}, 'helper'))"""

_COMPONENTS = _CANDIDATES + r""",
top_level AS (
    SELECT scan_id, component_type, CAST(NULL AS VARCHAR) AS subtype, split_part(directory, '/', 2) AS name
    FROM candidates WHERE depth = 1 AND has_go
),
nested AS (
    SELECT scan_id, component_type, split_part(directory, '/', 2) AS subtype, split_part(directory, '/', 3) AS name
    FROM candidates WHERE depth = 2 AND has_go
),
components AS (
    SELECT * FROM top_level
    WHERE NOT """ + _REJECTED.format(n="name") + r"""
      AND name NOT IN ('extensionauth', 'extensioncapabilities', 'extensionmiddleware', 'opampcustommessages',
                       'encoding', 'observer', 'storage')
    UNION ALL
    SELECT * FROM nested WHERE NOT """ + _REJECTED.format(n="name") + r"""
)"""

# Tags parsed by the version rule.
_TAG_VERSIONS = r"""
tag_stripped AS (
    SELECT *, regexp_replace(tag, '^v+', '') AS s FROM repo_tags
),
tag_cut AS (
    SELECT *, ends_with(s, '-SNAPSHOT') AS is_snapshot,
           CASE WHEN ends_with(s, '-SNAPSHOT') THEN left(s, length(s) - 9) ELSE s END AS core
    FROM tag_stripped
),
tag_parts AS (
    SELECT tag_id, distribution, tagged_at, is_snapshot,
           TRY_CAST(split_part(core, '.', 1) AS BIGINT) AS major,
           TRY_CAST(split_part(core, '.', 2) AS BIGINT) AS minor,
           TRY_CAST(split_part(core, '.', 3) AS BIGINT) AS patch
    FROM tag_cut WHERE regexp_full_match(core, '[0-9]+\.[0-9]+\.[0-9]+')
),
tag_versions AS (
    SELECT *, 'v' || major || '.' || minor || '.' || patch
              || CASE WHEN is_snapshot THEN '-SNAPSHOT' ELSE '' END AS label
    FROM tag_parts WHERE major IS NOT NULL AND minor IS NOT NULL AND patch IS NOT NULL
),
latest AS (
    SELECT d.distribution, r.label AS version, r.major, r.minor, r.patch
    FROM (SELECT DISTINCT distribution FROM repo_tags) d
    LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY distribution ORDER BY major DESC, minor DESC, patch DESC) AS n
        FROM tag_versions WHERE NOT is_snapshot
    ) r ON r.distribution = d.distribution AND r.n = 1
)"""

# A requested version parsed by the same rule, with no trimming.
_REQUEST_VERSIONS = r"""
req_stripped AS (
    SELECT *, regexp_replace(version, '^v+', '') AS s FROM run_requests
),
req_cut AS (
    SELECT *, ends_with(s, '-SNAPSHOT') AS snap,
           CASE WHEN ends_with(s, '-SNAPSHOT') THEN left(s, length(s) - 9) ELSE s END AS core
    FROM req_stripped
),
requests AS (
    SELECT request_id, mode, distribution, version, force, docs_root,
           CASE WHEN regexp_full_match(core, '[0-9]+\.[0-9]+\.[0-9]+')
                 AND TRY_CAST(split_part(core, '.', 1) AS BIGINT) IS NOT NULL
                 AND TRY_CAST(split_part(core, '.', 2) AS BIGINT) IS NOT NULL
                 AND TRY_CAST(split_part(core, '.', 3) AS BIGINT) IS NOT NULL
                THEN 'v' || TRY_CAST(split_part(core, '.', 1) AS BIGINT) || '.'
                     || TRY_CAST(split_part(core, '.', 2) AS BIGINT) || '.'
                     || TRY_CAST(split_part(core, '.', 3) AS BIGINT)
                     || CASE WHEN snap THEN '-SNAPSHOT' ELSE '' END
           END AS label
    FROM req_cut
)"""

CURRENT_SCANS_SQL = "WITH" + _SCAN_VERSIONS + """
SELECT distribution, version, scan_id, scans, files FROM current_scan
"""

SCAN_TREES_SQL = "WITH" + _CANDIDATES + """
SELECT * FROM candidates
"""

DISCOVER_COMPONENTS_SQL = "WITH" + _COMPONENTS + """
SELECT scan_id, component_type, name FROM components WHERE subtype IS NULL
"""

DISCOVER_NESTED_SQL = "WITH" + _COMPONENTS + """
SELECT scan_id, component_type, subtype, name FROM components WHERE subtype IS NOT NULL
"""

# Components of the counting scan of every tree and version, no manifests needed.
_INVENTORY_NAMES = "WITH" + _SCAN_VERSIONS + "," + _COMPONENTS + r""",
inventory AS (
    SELECT s.distribution, s.version, s.is_snapshot, s.major, s.minor, s.patch,
           c.component_type, c.subtype, c.name
    FROM components c JOIN current_scan s ON s.scan_id = c.scan_id
)"""

DROP_EXPERIMENTAL_SQL = _INVENTORY_NAMES + """
SELECT distribution, version, component_type, subtype, name FROM inventory
WHERE name <> 'x' || component_type
"""

FILTER_SUBTYPE_SQL = _INVENTORY_NAMES + """
SELECT distribution, version, component_type, subtype, name FROM inventory WHERE subtype IS NULL
"""

SUBTYPE_COVERAGE_SQL = _INVENTORY_NAMES + """
SELECT distribution, version, component_type, subtype, count(*) AS components
FROM inventory WHERE subtype IS NOT NULL AND subtype <> ''
GROUP BY distribution, version, component_type, subtype
"""

COMPONENT_VOCABULARY_SQL = _INVENTORY_NAMES + """
SELECT name, count(DISTINCT (distribution, version)) AS inventories
FROM inventory WHERE name IS NOT NULL AND name <> '' GROUP BY name
"""

COMPONENT_LIFETIMES_SQL = _INVENTORY_NAMES + r""",
releases AS (
    SELECT distribution, version,
           row_number() OVER (PARTITION BY distribution ORDER BY major, minor, patch) AS idx
    FROM current_scan WHERE NOT is_snapshot
),
held AS (
    SELECT DISTINCT i.distribution, i.version, i.component_type, i.name, r.idx
    FROM inventory i JOIN releases r ON r.distribution = i.distribution AND r.version = i.version
)
SELECT distribution, component_type, name,
       arg_min(version, idx) AS first_version, arg_max(version, idx) AS last_version,
       count(*) AS releases, max(idx) - min(idx) + 1 - count(*) AS gaps
FROM held GROUP BY distribution, component_type, name
"""

VERSION_CATALOG_SQL = "WITH" + _TAG_VERSIONS + """
SELECT tag_id, distribution, label, major, minor, patch, is_snapshot,
       dense_rank() OVER (PARTITION BY distribution ORDER BY major, minor, patch, NOT is_snapshot) AS rank
FROM tag_versions
"""

LATEST_RELEASE_SQL = "WITH" + _TAG_VERSIONS + """
SELECT distribution, version FROM latest
"""

NEXT_SNAPSHOT_SQL = "WITH" + _TAG_VERSIONS + """
SELECT distribution,
       CASE WHEN version IS NULL THEN 'v0.0.1-SNAPSHOT'
            ELSE 'v' || major || '.' || minor || '.' || (patch + 1) || '-SNAPSHOT' END AS version
FROM latest
"""

LIST_VERSIONS_SQL = "WITH" + _SCAN_VERSIONS + """
SELECT distribution, version, is_snapshot,
       row_number() OVER (PARTITION BY distribution
                          ORDER BY major DESC, minor DESC, patch DESC, NOT is_snapshot DESC) AS position
FROM current_scan
"""

FILTER_VERSIONS_SQL = "WITH" + _SCAN_VERSIONS + """
SELECT 'release' AS kind, distribution, version FROM current_scan WHERE NOT is_snapshot
"""

RELEASE_PAIRS_SQL = "WITH" + _SCAN_VERSIONS + """
SELECT * FROM (
    SELECT distribution,
           lag(version) OVER (PARTITION BY distribution ORDER BY major, minor, patch) AS old_version,
           version AS new_version
    FROM current_scan WHERE NOT is_snapshot
) WHERE old_version IS NOT NULL
"""

PENDING_VERSIONS_SQL = "WITH" + _SCAN_VERSIONS + "," + _REQUEST_VERSIONS + """
SELECT r.request_id, r.distribution, r.label AS version, coalesce(r.force, false) AS force
FROM requests r
LEFT JOIN current_scan s ON s.distribution = r.distribution AND s.version = r.label
WHERE r.mode = 'specific' AND r.distribution IS NOT NULL AND r.label IS NOT NULL
  AND (coalesce(r.force, false) OR s.version IS NULL)
"""

UNSCANNED_RELEASES_SQL = "WITH" + _SCAN_VERSIONS + "," + _TAG_VERSIONS + """
SELECT t.distribution, t.label AS version, min(t.tagged_at) AS tagged_at
FROM tag_versions t
WHERE NOT t.is_snapshot
  AND NOT EXISTS (SELECT 1 FROM current_scan s WHERE s.distribution = t.distribution AND s.version = t.label)
GROUP BY t.distribution, t.label
"""

VALIDATE_REQUESTS_SQL = "WITH" + _REQUEST_VERSIONS + """
SELECT request_id, mode, reason = 'ok' AS valid, reason FROM (
    SELECT request_id, mode,
           CASE WHEN version IS NOT NULL AND label IS NULL THEN 'bad_version'
                WHEN mode IN ('release', 'snapshot', 'specific') AND distribution IS NULL THEN 'no_distribution'
                WHEN distribution IS NOT NULL
                     AND distribution NOT IN (SELECT DISTINCT distribution FROM tree_files)
                    THEN 'unknown_distribution'
                WHEN mode IN ('publish', 'spelling') AND docs_root IS NULL THEN 'no_docs_root'
                ELSE 'ok' END AS reason
    FROM requests
)
"""

# Publish targets resolved against the stored versions of both trees.
_RESOLUTION = "WITH" + _SCAN_VERSIONS + "," + _TAG_VERSIONS + "," + _REQUEST_VERSIONS + r""",
default_target AS (
    SELECT version FROM latest WHERE distribution = 'contrib'
),
publish AS (
    SELECT r.request_id, r.version AS raw_version,
           CASE WHEN r.version IS NULL THEN (SELECT version FROM default_target) ELSE r.label END AS target
    FROM requests r WHERE r.mode = 'publish'
),
target_parts AS (
    SELECT DISTINCT target,
           TRY_CAST(split_part(regexp_replace(replace(target, '-SNAPSHOT', ''), '^v', ''), '.', 1) AS BIGINT) AS major,
           TRY_CAST(split_part(regexp_replace(replace(target, '-SNAPSHOT', ''), '^v', ''), '.', 2) AS BIGINT) AS minor,
           TRY_CAST(split_part(regexp_replace(replace(target, '-SNAPSHOT', ''), '^v', ''), '.', 3) AS BIGINT) AS patch,
           NOT ends_with(target, '-SNAPSHOT') AS is_release
    FROM publish WHERE target IS NOT NULL
),
wanted AS (
    SELECT t.*, d.distribution FROM target_parts t CROSS JOIN (VALUES ('core'), ('contrib')) d(distribution)
),
releases AS (
    SELECT distribution, version, major, minor, patch FROM current_scan WHERE NOT is_snapshot
),
resolved AS (
    SELECT w.target AS target_version, w.distribution,
           EXISTS (SELECT 1 FROM current_scan s WHERE s.distribution = w.distribution AND s.version = w.target)
               AS is_stored,
           (SELECT count(*) FROM releases r WHERE r.distribution = w.distribution) AS n_releases,
           (SELECT arg_max(r.version, (r.major, r.minor, r.patch)) FROM releases r
             WHERE r.distribution = w.distribution
               AND (r.major, r.minor, r.patch, true) <= (w.major, w.minor, w.patch, w.is_release)) AS not_newer,
           (SELECT arg_min(r.version, (r.major, r.minor, r.patch)) FROM releases r
             WHERE r.distribution = w.distribution) AS oldest
    FROM wanted w
),
resolution AS (
    SELECT target_version, distribution,
           CASE WHEN is_stored THEN target_version WHEN n_releases = 0 THEN NULL
                ELSE coalesce(not_newer, oldest) END AS resolved_version,
           CASE WHEN is_stored THEN 'exact' WHEN n_releases = 0 THEN 'no_release'
                WHEN not_newer IS NOT NULL THEN 'not_newer' ELSE 'oldest' END AS status
    FROM resolved
)"""

RESOLVE_VERSIONS_SQL = _RESOLUTION + """
SELECT target_version, distribution, resolved_version,
       resolved_version IS DISTINCT FROM target_version AS mismatch, status
FROM resolution
"""

VERSION_MISMATCH_REPORT_SQL = _RESOLUTION + """
SELECT p.request_id, d.distribution,
       CASE WHEN p.target IS NULL THEN p.raw_version ELSE p.target END AS target_version,
       CASE WHEN p.target IS NULL THEN NULL ELSE r.resolved_version END AS resolved_version,
       CASE WHEN p.target IS NULL THEN 'invalid' ELSE r.status END AS rule
FROM publish p CROSS JOIN (VALUES ('core'), ('contrib')) d(distribution)
LEFT JOIN resolution r ON r.target_version = p.target AND r.distribution = d.distribution
"""

# Spell-check findings: from the first character, a path that does not start
# with white space, :line:col, then " - Unknown word (word)".
_FINDINGS = r"""
findings AS (
    SELECT line_id, run_id, docs_root,
           regexp_extract(line, '^([^\s].*?):([0-9]+):([0-9]+)\s+-\s+Unknown word \((.+?)\)', 1) AS path,
           TRY_CAST(regexp_extract(line, '^([^\s].*?):([0-9]+):([0-9]+)\s+-\s+Unknown word \((.+?)\)', 2)
                    AS INTEGER) AS line,
           TRY_CAST(regexp_extract(line, '^([^\s].*?):([0-9]+):([0-9]+)\s+-\s+Unknown word \((.+?)\)', 3)
                    AS INTEGER) AS col,
           regexp_extract(line, '^([^\s].*?):([0-9]+):([0-9]+)\s+-\s+Unknown word \((.+?)\)', 4) AS word
    FROM spell_report
    WHERE regexp_matches(line, '^([^\s].*?):([0-9]+):([0-9]+)\s+-\s+Unknown word \((.+?)\)')
)"""

READ_SPELL_REPORT_SQL = "WITH" + _FINDINGS + """
SELECT * FROM findings
"""

KNOWN_WORDS_SQL = _INVENTORY_NAMES + "," + _FINDINGS + r""",
names AS (SELECT DISTINCT name FROM inventory WHERE name IS NOT NULL AND name <> '')
SELECT f.docs_root, f.path,
       coalesce(list_sort(list_distinct(list(f.word) FILTER (WHERE n.name IS NOT NULL))), []) AS words,
       EXISTS (SELECT 1 FROM doc_pages p WHERE p.docs_root = f.docs_root AND p.path = f.path) AS page_exists
FROM findings f LEFT JOIN names n ON n.name = f.word
GROUP BY f.docs_root, f.path
"""

STREAM_SPELL_FINDINGS_SQL = _INVENTORY_NAMES + "," + _FINDINGS + r""",
names AS (SELECT DISTINCT name FROM inventory WHERE name IS NOT NULL AND name <> ''),
distinct_findings AS (SELECT DISTINCT ON (line_id) * FROM findings)
SELECT f.docs_root, f.path,
       coalesce(list_sort(list_distinct(list(f.word) FILTER (WHERE n.name IS NOT NULL))), []) AS words,
       count(n.name) AS findings
FROM distinct_findings f LEFT JOIN names n ON n.name = f.word
GROUP BY f.docs_root, f.path
"""

REFERENCE_SQL = {
    "current_scans": CURRENT_SCANS_SQL,
    "scan_trees": SCAN_TREES_SQL,
    "discover_components": DISCOVER_COMPONENTS_SQL,
    "discover_nested": DISCOVER_NESTED_SQL,
    "drop_experimental": DROP_EXPERIMENTAL_SQL,
    "filter_subtype": FILTER_SUBTYPE_SQL,
    "subtype_coverage": SUBTYPE_COVERAGE_SQL,
    "component_vocabulary": COMPONENT_VOCABULARY_SQL,
    "component_lifetimes": COMPONENT_LIFETIMES_SQL,
    "version_catalog": VERSION_CATALOG_SQL,
    "latest_release": LATEST_RELEASE_SQL,
    "next_snapshot": NEXT_SNAPSHOT_SQL,
    "list_versions": LIST_VERSIONS_SQL,
    "filter_versions": FILTER_VERSIONS_SQL,
    "release_pairs": RELEASE_PAIRS_SQL,
    "pending_versions": PENDING_VERSIONS_SQL,
    "unscanned_releases": UNSCANNED_RELEASES_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "resolve_versions": RESOLVE_VERSIONS_SQL,
    "version_mismatch_report": VERSION_MISMATCH_REPORT_SQL,
    "read_spell_report": READ_SPELL_REPORT_SQL,
    "known_words": KNOWN_WORDS_SQL,
    "stream_spell_findings": STREAM_SPELL_FINDINGS_SQL,
}
"""Job name to its reference SQL."""

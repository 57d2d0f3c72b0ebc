"""Plain SQL statements of the audits and the department hierarchy.

Each states the result of the DataFrame operator of the same name and is
the reference it is compared with in the tests.
"""

MANAGER_ASSIGNMENT_ISSUES_SQL = """
SELECT * FROM (
  SELECT d.department_id, d.manager_id,
         CASE WHEN d.manager_id IS NULL THEN 'NO_MANAGER'
              WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = d.manager_id) THEN 'UNKNOWN_MANAGER'
              WHEN EXISTS (SELECT 1 FROM departments o
                           WHERE o.manager_id = d.manager_id AND o.department_id <> d.department_id)
                   THEN 'SHARED_MANAGER' END AS issue,
         COALESCE((SELECT bool_or(e.department_id = d.department_id) FROM employees e
                   WHERE e.employee_id = d.manager_id), false) AS manager_in_department
  FROM departments d) x
WHERE issue IS NOT NULL
"""

MANAGER_FLAG_MISMATCH_SQL = """
SELECT * FROM (
  SELECT ra.access_id, ra.granted_by, ra.employee_id, ra.is_manager_granted,
         CASE WHEN d.manager_id = ra.granted_by THEN 1 ELSE 0 END AS expected_flag
  FROM resource_access ra
  LEFT JOIN employees e ON e.employee_id = ra.employee_id
  LEFT JOIN departments d ON d.department_id = e.department_id) x
WHERE is_manager_granted IS NULL OR is_manager_granted <> expected_flag
"""

GRANT_RULE_AUDIT_SQL = """
SELECT * FROM (
  SELECT ra.access_id, ra.resource_id, ra.employee_id, ra.granted_by,
    CASE
      WHEN r.resource_id IS NULL THEN '-20004'
      WHEN ge.employee_id IS NULL OR gb.employee_id IS NULL THEN '-20002'
      WHEN COALESCE(r.owner_id = ra.granted_by, false) = false
           AND COALESCE(d.manager_id = ra.granted_by, false) = false THEN '-20006'
      WHEN ge.allow_access = 0 THEN '-20007'
      WHEN EXISTS (SELECT 1 FROM access_restrictions ar
                   WHERE ar.employee_id = ra.employee_id AND ar.restricted_employee_id = ra.granted_by)
           AND COALESCE(d.manager_id = ra.granted_by, false) = false THEN '-20008'
      WHEN EXISTS (SELECT 1 FROM resource_access o
                   WHERE o.resource_id = ra.resource_id AND o.employee_id = ra.employee_id
                     AND o.access_id < ra.access_id) THEN '-20009'
    END AS violation
  FROM resource_access ra
  LEFT JOIN resources r ON r.resource_id = ra.resource_id
  LEFT JOIN employees ge ON ge.employee_id = ra.employee_id
  LEFT JOIN employees gb ON gb.employee_id = ra.granted_by
  LEFT JOIN departments d ON d.department_id = ge.department_id) x
WHERE violation IS NOT NULL
"""

DUPLICATE_LINKS_SQL = """
SELECT 'resource_access' AS table_name, resource_id AS first_id, employee_id AS second_id,
       COUNT(*) AS copies, MIN(access_id) AS kept_id
FROM resource_access GROUP BY resource_id, employee_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'resource_category_mapping', resource_id, category_id, COUNT(*), MIN(mapping_id)
FROM resource_category_mapping GROUP BY resource_id, category_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'resource_tags', resource_id, tag_id, COUNT(*), MIN(resource_tag_id)
FROM resource_tags GROUP BY resource_id, tag_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'access_restrictions', employee_id, restricted_employee_id, COUNT(*), MIN(restriction_id)
FROM access_restrictions GROUP BY employee_id, restricted_employee_id HAVING COUNT(*) > 1
"""

VERSION_NUMBER_ANOMALIES_SQL = """
SELECT resource_id, versions, max_version, duplicate_numbers, missing_numbers FROM (
  SELECT resource_id,
         SUM(k) AS versions,
         MAX(version_number) AS max_version,
         COUNT(*) FILTER (WHERE k > 1) AS duplicate_numbers,
         GREATEST(MAX(version_number), 0) - COUNT(*) FILTER (WHERE version_number >= 1) AS missing_numbers,
         MIN(version_number) AS lo
  FROM (SELECT resource_id, version_number, COUNT(*) AS k
        FROM resource_versions GROUP BY resource_id, version_number) per_number
  GROUP BY resource_id) x
WHERE NOT (lo = 1 AND max_version = versions AND duplicate_numbers = 0)
"""

RESOURCE_TITLE_DRIFT_SQL = """
SELECT r.resource_id, r.title AS current_title, v.title AS latest_version_title,
       v.version_number AS latest_version_number
FROM resources r
JOIN (SELECT *, row_number() OVER (PARTITION BY resource_id
                                   ORDER BY version_number DESC, version_id DESC) AS rn
      FROM resource_versions) v ON v.resource_id = r.resource_id AND v.rn = 1
WHERE r.title IS DISTINCT FROM v.title
"""

EFFECTIVE_ACCESS_SQL = """
SELECT COALESCE(g.resource_id, o.resource_id) AS resource_id,
       COALESCE(g.employee_id, o.employee_id) AS employee_id,
       o.resource_id IS NOT NULL AS via_owner,
       COALESCE(g.n, 0) AS grant_count
FROM (SELECT resource_id, employee_id, COUNT(*) AS n FROM resource_access GROUP BY 1, 2) g
FULL OUTER JOIN (SELECT DISTINCT resource_id, owner_id AS employee_id FROM resources
                 WHERE owner_id IS NOT NULL) o
  ON o.resource_id = g.resource_id AND o.employee_id = g.employee_id
"""

OPTED_OUT_GRANT_HOLDERS_SQL = """
SELECT e.employee_id, COUNT(*) AS grants_held,
       COUNT(*) FILTER (WHERE ra.is_manager_granted = 1) AS manager_grants,
       MAX(ra.granted_at) AS latest_granted_at
FROM employees e JOIN resource_access ra ON ra.employee_id = e.employee_id
WHERE e.allow_access = 0
GROUP BY e.employee_id
"""

DEPARTMENT_TREE_SQL = """
WITH RECURSIVE walk(department_id, cur, path, status) AS (
  SELECT department_id, parent_id, [department_id],
         CASE WHEN parent_id IS NULL THEN 'root' ELSE 'go' END
  FROM departments
  UNION ALL
  SELECT w.department_id, p.parent_id,
         CASE WHEN p.department_id IS NULL THEN w.path ELSE list_prepend(p.department_id, w.path) END,
         CASE WHEN p.department_id IS NULL THEN 'dangling'
              WHEN list_contains(w.path, p.department_id) THEN 'cycle'
              WHEN p.parent_id IS NULL THEN 'root'
              ELSE 'go' END
  FROM walk w LEFT JOIN departments p ON p.department_id = w.cur
  WHERE w.status = 'go'
)
SELECT department_id,
       CASE WHEN status = 'root' THEN path[1] END AS root_id,
       CAST(CASE WHEN status = 'root' THEN len(path) - 1 END AS INTEGER) AS depth,
       CASE WHEN status = 'root' THEN path END AS path
FROM walk WHERE status <> 'go'
"""

DEPARTMENT_SUBTREE_ACCESS_SQL = """
WITH RECURSIVE up(department_id, anc, seen) AS (
  SELECT department_id, department_id, [department_id] FROM departments
  UNION ALL
  SELECT u.department_id, p.parent_id, list_append(u.seen, p.parent_id)
  FROM up u JOIN departments p ON p.department_id = u.anc
  WHERE p.parent_id IS NOT NULL AND NOT list_contains(u.seen, p.parent_id)
    AND EXISTS (SELECT 1 FROM departments x WHERE x.department_id = p.parent_id)
),
pairs AS (SELECT DISTINCT department_id AS member, anc FROM up),
per_dept AS (
  SELECT e.department_id, COUNT(*) AS emps, COALESCE(SUM(g.n), 0) AS grants
  FROM employees e
  LEFT JOIN (SELECT employee_id, COUNT(*) AS n FROM resource_access GROUP BY 1) g
         ON g.employee_id = e.employee_id
  WHERE e.department_id IS NOT NULL
  GROUP BY e.department_id
)
SELECT p.anc AS department_id, COUNT(*) AS subtree_departments,
       CAST(COALESCE(SUM(pd.emps), 0) AS BIGINT) AS subtree_employees,
       CAST(COALESCE(SUM(pd.grants), 0) AS BIGINT) AS subtree_access_count
FROM pairs p LEFT JOIN per_dept pd ON pd.department_id = p.member
GROUP BY p.anc
"""

DEDUPLICATED_LINK_ROWS_SQL = """
SELECT 'resource_access' AS table_name, MIN(access_id) AS link_id, resource_id AS first_id, employee_id AS second_id
FROM resource_access GROUP BY resource_id, employee_id
UNION ALL
SELECT 'resource_category_mapping', MIN(mapping_id), resource_id, category_id
FROM resource_category_mapping GROUP BY resource_id, category_id
UNION ALL
SELECT 'resource_tags', MIN(resource_tag_id), resource_id, tag_id
FROM resource_tags GROUP BY resource_id, tag_id
UNION ALL
SELECT 'access_restrictions', MIN(restriction_id), employee_id, restricted_employee_id
FROM access_restrictions GROUP BY employee_id, restricted_employee_id
"""

"""Plain SQL statements of the lookups, search and bulk checks over the stored tables.

Each states the result of the DataFrame operator of the same name and is
the reference it is compared with in the tests.
"""

GET_DEPARTMENT_INFO_SQL = """
SELECT d.department_id, d.name, e.employee_id, e.first_name, e.last_name
FROM departments d LEFT JOIN employees e ON e.employee_id = d.manager_id
"""

GET_EMPLOYEES_LIST_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, d.name AS department
FROM employees e JOIN departments d ON d.department_id = e.department_id
"""

GET_CATEGORIES_LIST_SQL = """
SELECT c.category_id, c.name, NULLIF(c.description, '') AS description,
       (SELECT COUNT(*) FROM resource_category_mapping m WHERE m.category_id = c.category_id) AS resources_count
FROM resource_categories c
ORDER BY c.name COLLATE "C", c.category_id
"""

GET_CATEGORY_RESOURCES_SQL = """
SELECT m.category_id, r.resource_id, r.title, o.first_name || ' ' || o.last_name AS owner_name, r.created_at
FROM resource_categories c
JOIN resource_category_mapping m ON m.category_id = c.category_id
JOIN resources r ON r.resource_id = m.resource_id
JOIN employees o ON o.employee_id = r.owner_id
ORDER BY m.category_id, r.created_at DESC NULLS FIRST
"""

GET_EMPLOYEE_RESOURCES_SQL = """
SELECT e.employee_id, r.resource_id, r.title, r.created_at
FROM employees e JOIN resources r ON r.owner_id = e.employee_id
ORDER BY e.employee_id, r.created_at DESC NULLS FIRST
"""

GET_SHARED_RESOURCES_SQL = """
SELECT ra.employee_id, ra.resource_id, r.title, o.first_name || ' ' || o.last_name AS owner_name,
       ra.granted_at, ra.is_manager_granted
FROM employees e
JOIN resource_access ra ON ra.employee_id = e.employee_id
JOIN resources r ON r.resource_id = ra.resource_id
JOIN employees o ON o.employee_id = r.owner_id
ORDER BY ra.employee_id, ra.granted_at DESC NULLS FIRST
"""

GET_RESOURCE_VERSIONS_SQL = """
SELECT v.resource_id, v.version_id, v.title, v.version_number, v.created_at,
       a.first_name || ' ' || a.last_name AS created_by
FROM resources r
JOIN resource_versions v ON v.resource_id = r.resource_id
JOIN employees a ON a.employee_id = v.created_by
ORDER BY v.resource_id, v.version_number DESC
"""

# Search for the word 'license' in titles and in any version's content.
SEARCH_LICENSE_SQL = """
SELECT r.resource_id, r.title, o.first_name || ' ' || o.last_name AS owner_name, r.created_at
FROM resources r JOIN employees o ON o.employee_id = r.owner_id
WHERE lower(r.title) LIKE '%license%'
   OR EXISTS (SELECT 1 FROM resource_versions v
              WHERE v.resource_id = r.resource_id AND lower(v.content) LIKE '%license%')
ORDER BY r.created_at DESC NULLS FIRST
"""

VALIDATE_DEPARTMENT_SQL = """
SELECT q.request_id, q.department_id,
       EXISTS (SELECT 1 FROM departments d WHERE d.department_id = q.department_id) AS is_valid
FROM requests q
"""

VALIDATE_EMPLOYEE_SQL = """
SELECT q.request_id, q.employee_id,
       EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = q.employee_id) AS is_valid
FROM requests q
"""

VALIDATE_RESOURCE_SQL = """
SELECT q.request_id, q.resource_id,
       EXISTS (SELECT 1 FROM resources r WHERE r.resource_id = q.resource_id) AS is_valid
FROM requests q
"""

CAN_MANAGE_ACCESS_SQL = """
SELECT q.request_id, q.granted_by AS employee_id, q.employee_id AS target_employee_id,
       COALESCE(
         EXISTS (SELECT 1 FROM employees a WHERE a.employee_id = q.granted_by)
         AND EXISTS (SELECT 1 FROM employees t WHERE t.employee_id = q.employee_id)
         AND (q.granted_by = q.employee_id
              OR EXISTS (SELECT 1 FROM employees t JOIN departments d ON d.department_id = t.department_id
                         WHERE t.employee_id = q.employee_id AND d.manager_id = q.granted_by)),
         false) AS can_manage
FROM requests q
WHERE q.command = 'grant_resource_access'
"""

HAS_RESOURCE_ACCESS_SQL = """
SELECT q.request_id, q.resource_id, q.employee_id,
       (EXISTS (SELECT 1 FROM resource_access ra
                WHERE ra.resource_id = q.resource_id AND ra.employee_id = q.employee_id)
        OR EXISTS (SELECT 1 FROM resources r
                   WHERE r.resource_id = q.resource_id AND r.owner_id = q.employee_id)) AS has_access
FROM requests q
WHERE q.command IN ('add_comment', 'attach_file')
"""

ANSWER_EMPLOYEE_LOOKUPS_SQL = """
SELECT q.employee_id, CASE WHEN e.employee_id IS NULL THEN '-20002' END AS error_code,
       CASE WHEN e.employee_id IS NOT NULL THEN
           (SELECT COUNT(*) FROM resources s WHERE s.owner_id = q.employee_id) END AS owned_documents,
       CASE WHEN e.employee_id IS NOT NULL THEN
           (SELECT COUNT(*) FROM resource_access a JOIN resources s USING (resource_id) JOIN employees o ON o.employee_id = s.owner_id
            WHERE a.employee_id = q.employee_id) END AS shared_documents
FROM (SELECT DISTINCT employee_id FROM requests WHERE employee_id IS NOT NULL) q
LEFT JOIN employees e ON e.employee_id = q.employee_id
"""

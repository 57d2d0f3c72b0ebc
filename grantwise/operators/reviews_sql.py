"""Plain SQL statements of the review worklists, which the tests compare the operators with."""

ACCESS_REVIEW_QUEUE_SQL = """
SELECT * FROM (
    SELECT a.access_id, a.resource_id, a.employee_id, a.granted_by, a.granted_at,
           EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = a.employee_id AND e.allow_access = 0) AS opted_out,
           EXISTS (SELECT 1 FROM access_restrictions r
                   WHERE r.employee_id = a.employee_id AND r.restricted_employee_id = a.granted_by) AS restricted_grantor,
           CASE WHEN EXISTS (SELECT 1 FROM employees e JOIN departments d USING (department_id)
                             WHERE e.employee_id = a.employee_id AND d.manager_id = a.granted_by) THEN 'manager'
                WHEN EXISTS (SELECT 1 FROM resources s
                             WHERE s.resource_id = a.resource_id AND s.owner_id = a.granted_by) THEN 'owner'
                ELSE 'none' END AS grantor_role
    FROM resource_access a
) WHERE opted_out OR restricted_grantor
"""

REMOVAL_BLOCKERS_SQL = """
WITH asked AS (
    SELECT DISTINCT 'employee' AS entity_type, employee_id AS entity_id FROM requests
    WHERE command = 'remove_employee' AND employee_id IN (SELECT employee_id FROM employees)
    UNION ALL SELECT DISTINCT 'resource', resource_id FROM requests
    WHERE command = 'remove_resource' AND resource_id IN (SELECT resource_id FROM resources)
    UNION ALL SELECT DISTINCT 'category', category_id FROM requests
    WHERE command = 'delete_category' AND category_id IN (SELECT category_id FROM resource_categories)
), held AS (
    SELECT 'employee' AS entity_type, manager_id AS entity_id, 'departments' AS table_name, 'manager_id' AS column_name FROM departments
    UNION ALL SELECT 'employee' AS entity_type, owner_id AS entity_id, 'resources' AS table_name, 'owner_id' AS column_name FROM resources
    UNION ALL SELECT 'employee' AS entity_type, employee_id AS entity_id, 'resource_access' AS table_name, 'employee_id' AS column_name FROM resource_access
    UNION ALL SELECT 'employee' AS entity_type, granted_by AS entity_id, 'resource_access' AS table_name, 'granted_by' AS column_name FROM resource_access
    UNION ALL SELECT 'employee' AS entity_type, employee_id AS entity_id, 'access_restrictions' AS table_name, 'employee_id' AS column_name FROM access_restrictions
    UNION ALL SELECT 'employee' AS entity_type, restricted_employee_id AS entity_id, 'access_restrictions' AS table_name, 'restricted_employee_id' AS column_name FROM access_restrictions
    UNION ALL SELECT 'employee' AS entity_type, created_by AS entity_id, 'resource_versions' AS table_name, 'created_by' AS column_name FROM resource_versions
    UNION ALL SELECT 'employee' AS entity_type, assigned_by AS entity_id, 'resource_category_mapping' AS table_name, 'assigned_by' AS column_name FROM resource_category_mapping
    UNION ALL SELECT 'employee' AS entity_type, assigned_by AS entity_id, 'resource_tags' AS table_name, 'assigned_by' AS column_name FROM resource_tags
    UNION ALL SELECT 'employee' AS entity_type, employee_id AS entity_id, 'resource_comments' AS table_name, 'employee_id' AS column_name FROM resource_comments
    UNION ALL SELECT 'resource' AS entity_type, resource_id AS entity_id, 'resource_versions' AS table_name, 'resource_id' AS column_name FROM resource_versions
    UNION ALL SELECT 'resource' AS entity_type, resource_id AS entity_id, 'resource_category_mapping' AS table_name, 'resource_id' AS column_name FROM resource_category_mapping
    UNION ALL SELECT 'resource' AS entity_type, resource_id AS entity_id, 'resource_tags' AS table_name, 'resource_id' AS column_name FROM resource_tags
    UNION ALL SELECT 'resource' AS entity_type, resource_id AS entity_id, 'resource_comments' AS table_name, 'resource_id' AS column_name FROM resource_comments
    UNION ALL SELECT 'category' AS entity_type, category_id AS entity_id, 'resource_category_mapping' AS table_name, 'category_id' AS column_name FROM resource_category_mapping
)
SELECT entity_type, entity_id, table_name, column_name, COUNT(*) AS blocking_rows
FROM held JOIN asked USING (entity_type, entity_id)
GROUP BY ALL
"""

DOCUMENT_CATALOG_SQL = """
SELECT s.resource_id, s.title, s.created_at, e.first_name || ' ' || e.last_name AS owner_name, d.name AS owner_department,
       v.version_number, NULLIF(v.content, '') AS content,
       COALESCE((SELECT LIST(DISTINCT c.name ORDER BY c.name) FROM resource_category_mapping m
                 JOIN resource_categories c USING (category_id) WHERE m.resource_id = s.resource_id), []) AS categories,
       COALESCE((SELECT LIST(DISTINCT t.name ORDER BY t.name) FROM resource_tags m
                 JOIN tags t USING (tag_id) WHERE m.resource_id = s.resource_id), []) AS tags,
       (SELECT COUNT(*) FROM resource_comments m WHERE m.resource_id = s.resource_id) AS comment_count,
       (SELECT COUNT(DISTINCT employee_id) FROM (
            SELECT a.employee_id FROM resource_access a WHERE a.resource_id = s.resource_id
            UNION ALL SELECT s.owner_id)) AS reader_count
FROM resources s
LEFT JOIN employees e ON e.employee_id = s.owner_id
LEFT JOIN departments d ON d.department_id = e.department_id
LEFT JOIN (SELECT *, ROW_NUMBER() OVER (PARTITION BY resource_id ORDER BY version_number DESC, version_id DESC) AS nth
           FROM resource_versions) v ON v.resource_id = s.resource_id AND v.nth = 1
"""

ACCESS_PEER_COMPARISON_SQL = """
WITH held AS (
    SELECT DISTINCT employee_id, resource_id, e.department_id
    FROM (SELECT employee_id, resource_id FROM resource_access UNION ALL SELECT owner_id, resource_id FROM resources)
    JOIN employees e USING (employee_id) JOIN departments d ON d.department_id = e.department_id
)
SELECT employee_id, resource_id, department_id,
       (SELECT COUNT(*) FROM employees e WHERE e.department_id = held.department_id) AS department_members,
       COUNT(*) OVER (PARTITION BY department_id, resource_id) AS members_with_access
FROM held
"""

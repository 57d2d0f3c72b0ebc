"""Plain SQL statements of the access reports over the stored tables.

They state each report's result in standard SQL (run by an embedded SQL
engine in the tests) and serve as the reference the DataFrame versions are
compared with.  Department-parameterised reports answer for every
department.
"""

EMPLOYEE_ACCESS_VIEW_SQL = """
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, d.name AS department,
       COALESCE(g.n, 0) AS access_count, COALESCE(g.m, 0) AS manager_granted_count
FROM employees e
JOIN departments d ON d.department_id = e.department_id
LEFT JOIN (SELECT employee_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_manager_granted = 1) AS m
           FROM resource_access GROUP BY employee_id) g ON g.employee_id = e.employee_id
ORDER BY access_count DESC, e.employee_id
"""

RESOURCE_ACCESS_VIEW_SQL = """
SELECT r.resource_id, r.title AS resource_title, e.first_name || ' ' || e.last_name AS owner_name,
       d.name AS owner_department, COALESCE(g.n, 0) AS access_count, COALESCE(g.m, 0) AS manager_granted_count
FROM resources r
JOIN employees e ON e.employee_id = r.owner_id
JOIN departments d ON d.department_id = e.department_id
LEFT JOIN (SELECT resource_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_manager_granted = 1) AS m
           FROM resource_access GROUP BY resource_id) g ON g.resource_id = r.resource_id
ORDER BY access_count DESC, r.resource_id
"""

GRANTS_ISSUED_BY_EMPLOYEE_SQL = """
SELECT d.department_id, e.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       COALESCE(g.n, 0) AS granted_access_count
FROM departments d
JOIN employees e ON e.department_id = d.department_id
LEFT JOIN (SELECT granted_by, COUNT(*) AS n FROM resource_access GROUP BY granted_by) g
       ON g.granted_by = e.employee_id
ORDER BY d.department_id, granted_access_count DESC, e.employee_id
"""

CROSS_DEPARTMENT_GRANTS_SQL = """
SELECT d.department_id, td.name AS target_department, COUNT(*) AS access_count
FROM departments d
JOIN employees gr ON gr.department_id = d.department_id
JOIN resource_access ra ON ra.granted_by = gr.employee_id
JOIN employees ge ON ge.employee_id = ra.employee_id
JOIN departments td ON td.department_id = ge.department_id
WHERE ge.department_id <> d.department_id
GROUP BY d.department_id, td.name
ORDER BY access_count DESC
"""

EMPLOYEES_WITH_MANY_GRANTS_SQL = """
SELECT d.department_id, e.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       COUNT(*) AS access_count
FROM departments d
JOIN employees e ON e.department_id = d.department_id
JOIN resource_access ra ON ra.employee_id = e.employee_id
GROUP BY d.department_id, e.employee_id, e.first_name, e.last_name
HAVING COUNT(*) > 3
ORDER BY access_count DESC
"""

OPTED_OUT_EMPLOYEES_BY_DEPARTMENT_SQL = """
SELECT d.name AS department, COUNT(*) AS restricted_employees_count,
       string_agg(e.first_name || ' ' || e.last_name, ', '
                  ORDER BY e.last_name COLLATE "C", e.employee_id) AS employees_list
FROM employees e
JOIN departments d ON d.department_id = e.department_id
WHERE e.allow_access = 0
GROUP BY d.name
ORDER BY restricted_employees_count DESC
"""

MANAGER_TEAM_ACCESS_SQL = """
SELECT d.name AS department, m.first_name || ' ' || m.last_name AS manager_name,
       e.first_name || ' ' || e.last_name AS employee_name,
       CAST(COALESCE(SUM(g.n), 0) AS BIGINT) AS access_count
FROM departments d
JOIN employees m ON m.employee_id = d.manager_id
JOIN employees e ON e.department_id = d.department_id
LEFT JOIN (SELECT employee_id, COUNT(*) AS n FROM resource_access GROUP BY employee_id) g
       ON g.employee_id = e.employee_id
GROUP BY d.name, m.first_name, m.last_name, e.first_name, e.last_name
ORDER BY department, access_count DESC
"""

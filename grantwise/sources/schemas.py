"""Declared schemas and rules of the governance tables.

Every table has a numeric surrogate key in its first column.  Timestamps
carry no zone (``TimestampNTZType``) and flags are 32-bit integers that may
hold NULL or any digit, so they are not booleans.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "long": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "ts": TimestampNTZType(),
    "binary": BinaryType(),
}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "departments": _schema(
        "department_id long, name string, manager_id long, parent_id long"
    ),
    "employees": _schema(
        "employee_id long, first_name string, last_name string, department_id long,"
        " allow_access int, created_at ts, updated_at ts"
    ),
    "resources": _schema(
        "resource_id long, title string, owner_id long, created_at ts, updated_at ts"
    ),
    "resource_access": _schema(
        "access_id long, resource_id long, employee_id long, granted_by long,"
        " granted_at ts, is_manager_granted int"
    ),
    "access_restrictions": _schema(
        "restriction_id long, employee_id long, restricted_employee_id long, created_at ts"
    ),
    "resource_versions": _schema(
        "version_id long, resource_id long, title string, content string,"
        " version_number long, created_at ts, created_by long"
    ),
    "resource_categories": _schema("category_id long, name string, description string"),
    "resource_category_mapping": _schema(
        "mapping_id long, resource_id long, category_id long, assigned_at ts, assigned_by long"
    ),
    "tags": _schema("tag_id long, name string"),
    "resource_tags": _schema(
        "resource_tag_id long, resource_id long, tag_id long, assigned_at ts, assigned_by long"
    ),
    "resource_comments": _schema(
        "comment_id long, resource_id long, employee_id long, comment_text string,"
        " created_at ts, updated_at ts"
    ),
    "resource_files": _schema(
        "file_id long, resource_id long, file_name string, file_size long,"
        " file_type string, file_content binary, uploaded_at ts, uploaded_by long"
    ),
    "logs": _schema(
        "log_id long, action_type string, entity_type string, entity_id long,"
        " performed_by long, performed_at ts, details string"
    ),
    "requests": _schema(
        "request_id long, requested_at ts, command string, resource_id long,"
        " employee_id long, owner_id long, granted_by long, access_id long,"
        " requested_by long, restriction_id long, restricted_employee_id long,"
        " restrict_all int, allow_access int, department_id long, manager_id long,"
        " parent_id long, category_id long, mapping_id long, tag_id long,"
        " comment_id long, name string, description string, first_name string,"
        " last_name string, title string, content string, comment_text string,"
        " file_name string, file_size long, file_type string, file_content binary"
    ),
}

# The governance tables proper, in dependency order; ``requests`` is the feed.
GOVERNANCE_TABLES: tuple[str, ...] = (
    "departments",
    "employees",
    "resources",
    "resource_access",
    "access_restrictions",
    "resource_versions",
    "resource_categories",
    "resource_category_mapping",
    "tags",
    "resource_tags",
    "resource_comments",
    "resource_files",
    "logs",
)

# Tables delivered as files; resource_files and logs start empty when absent.
OPTIONAL_TABLES: frozenset[str] = frozenset({"resource_files", "logs"})


def key_column(table: str) -> str:
    """The primary-key column, always the first one."""
    return SCHEMAS[table].fields[0].name


# Columns declared NOT NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "departments": ("department_id", "name"),
    "employees": ("employee_id", "first_name", "last_name"),
    "resources": ("resource_id", "title", "owner_id"),
    "resource_access": ("access_id", "resource_id", "employee_id", "granted_by"),
    "access_restrictions": ("restriction_id", "employee_id", "restricted_employee_id"),
    "resource_versions": ("version_id", "resource_id", "title", "version_number", "created_by"),
    "resource_categories": ("category_id", "name"),
    "resource_category_mapping": ("mapping_id", "resource_id", "category_id", "assigned_by"),
    "tags": ("tag_id", "name"),
    "resource_tags": ("resource_tag_id", "resource_id", "tag_id", "assigned_by"),
    "resource_comments": ("comment_id", "resource_id", "employee_id", "comment_text"),
    "resource_files": ("file_id", "resource_id", "file_name", "file_size", "uploaded_by"),
    "logs": ("log_id", "action_type", "entity_type"),
}

# Declared maximum lengths of text columns, in characters.
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("departments", "name"): 100,
    ("employees", "first_name"): 50,
    ("employees", "last_name"): 50,
    ("resources", "title"): 255,
    ("resource_versions", "title"): 255,
    ("resource_categories", "name"): 100,
    ("resource_categories", "description"): 500,
    ("tags", "name"): 50,
    ("resource_files", "file_name"): 255,
    ("resource_files", "file_type"): 100,
    ("logs", "action_type"): 50,
    ("logs", "entity_type"): 50,
    ("logs", "details"): 4000,
}

# Foreign keys: (table, column) -> referenced table (its key column).
# departments.manager_id deliberately has none.
FOREIGN_KEYS: dict[tuple[str, str], str] = {
    ("departments", "parent_id"): "departments",
    ("employees", "department_id"): "departments",
    ("resources", "owner_id"): "employees",
    ("resource_access", "resource_id"): "resources",
    ("resource_access", "employee_id"): "employees",
    ("resource_access", "granted_by"): "employees",
    ("access_restrictions", "employee_id"): "employees",
    ("access_restrictions", "restricted_employee_id"): "employees",
    ("resource_versions", "resource_id"): "resources",
    ("resource_versions", "created_by"): "employees",
    ("resource_category_mapping", "resource_id"): "resources",
    ("resource_category_mapping", "category_id"): "resource_categories",
    ("resource_category_mapping", "assigned_by"): "employees",
    ("resource_tags", "resource_id"): "resources",
    ("resource_tags", "tag_id"): "tags",
    ("resource_tags", "assigned_by"): "employees",
    ("resource_comments", "resource_id"): "resources",
    ("resource_comments", "employee_id"): "employees",
    ("resource_files", "resource_id"): "resources",
    ("resource_files", "uploaded_by"): "employees",
    ("logs", "performed_by"): "employees",
}

# When a column is filled: in any case, where it is NULL, or where a row comes without it.
ALWAYS, IF_NULL, IF_OMITTED = "always", "if null", "if omitted"
# The time at which a row is inserted or updated.
NOW = object()

# Values that inserted and updated rows get by themselves: table -> column -> (when, value).
DEFAULTS: dict[str, dict[str, dict[str, tuple[str, object]]]] = {
    "insert": {
        "employees": {"created_at": (ALWAYS, NOW), "allow_access": (IF_OMITTED, 1)},
        "resources": {"created_at": (ALWAYS, NOW)},
        "resource_comments": {"created_at": (ALWAYS, NOW)},
        "resource_access": {"granted_at": (IF_NULL, NOW), "is_manager_granted": (IF_OMITTED, 0)},
        "access_restrictions": {"created_at": (IF_NULL, NOW)},
        "resource_versions": {"created_at": (IF_NULL, NOW)},
        "resource_category_mapping": {"assigned_at": (IF_NULL, NOW)},
        "resource_tags": {"assigned_at": (IF_NULL, NOW)},
        "resource_files": {"uploaded_at": (IF_NULL, NOW)},
        "logs": {"performed_at": (IF_OMITTED, NOW)},
    },
    "update": {
        "employees": {"updated_at": (ALWAYS, NOW)},
        "resources": {"updated_at": (ALWAYS, NOW)},
        "resource_comments": {"updated_at": (ALWAYS, NOW)},
    },
}

# The twenty-four governance commands of the feed.
COMMANDS: tuple[str, ...] = (
    "grant_resource_access",
    "revoke_resource_access",
    "revoke_granted_access",
    "add_access_restriction",
    "remove_access_restriction",
    "restrict_access",
    "create_resource_version",
    "add_resource_category",
    "remove_resource_category",
    "add_tag_to_resource",
    "create_tag",
    "add_comment",
    "update_comment",
    "attach_file",
    "add_department",
    "add_child_department",
    "add_employee",
    "remove_employee",
    "update_access_setting",
    "create_category",
    "update_category",
    "delete_category",
    "add_resource",
    "remove_resource",
)

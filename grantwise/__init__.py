"""grantwise: document-access governance analytics on Spark.

The library works over the tables of an HR and document-access database
(departments, employees, documents called resources, grants, restrictions,
versions, categories, tags, comments, files and the audit log) and over the
feed of governance commands that change them.

* ``grantwise.sources``   - declared schemas, typed loading, snapshots.
* ``grantwise.functions`` - column helpers and sequence-style id assignment.
* ``grantwise.operators`` - reports, lookups, search, bulk checks, audits
  and the set-based command jobs.
* ``grantwise.plans``     - whole jobs: report publishing, feed application.
* ``grantwise.streaming`` - the command feed read as a stream.
"""

from grantwise.sources.tables import GovernanceTables, load_tables

__all__ = ["GovernanceTables", "load_tables"]

"""tickflow: acquire daily derivatives tick archives and load them into analysis-ready tables.

Every step is a Spark job over a table: backfill requests become windows of weekdays, weekdays
become download work items, work items become fetched archives, archives become landed objects,
landed CSV objects become a typed, checked, month-partitioned and sorted tick table or batched
database inserts.  Modules:

* ``tickflow.schema``     - the fixed tick schema, header, required columns and sort key
* ``tickflow.functions``  - column expressions (trading calendar, strict parsing, CSV encoding, paths)
* ``tickflow.operators``  - DataFrame to DataFrame operators
* ``tickflow.sources``    - tick CSV scans, landed-file listings, archive fetching
* ``tickflow.sinks``      - the tick table, CSV export, object landing, batched database inserts
* ``tickflow.plans``      - acquisition and load compositions, and jobs over a folder of tables
* ``tickflow.streaming``  - incremental loads and continuously maintained reports
"""

__version__ = "0.1.0"

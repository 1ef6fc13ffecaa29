"""tidemark: Spark jobs that turn messy operational extracts into validated, reconciled report tables.

Three pipelines are built from shared DataFrame operators:

* ``tidemark.plans.attendance`` - school attendance: staging, quality labels, chronic-absence marts, dashboards.
* ``tidemark.plans.diagnoses`` - visit diagnoses: code repair, top-10 codes, flu share against an off-season baseline.
* ``tidemark.plans.reconciliation`` and ``tidemark.plans.reports`` - register, ledger and bank reconciliation,
  the exception ledger and the weekly report tables.

Every public query takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet file per extract.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

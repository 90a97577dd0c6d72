"""Order analytics for an online shop, as Spark DataFrame jobs.

Subpackages:

- ``sources``: reading and committing the store; CSV import and export.
- ``functions``: column expressions shared by the jobs (text typing rules,
  global ranks, running sums that stay parallel under skew).
- ``operators``: DataFrame-to-DataFrame building blocks (typing, integrity
  checks, derivations, KPIs, reports, analytics, graph and model jobs,
  data generation).
- ``plans``: jobs that bind a store folder to operators; each takes
  ``(spark, path)`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

"""strata: forum-data maintenance and analytics jobs on Spark DataFrames.

The library turns the usual jobs of a large Q&A forum dump into Spark plans:
erasing a member along foreign-key chains, integrity checks, an era archive
with partition-level retention, two-level storage layouts with pruned reads,
engagement segments and their overlap matrices, latest-value lookups,
milestone timelines of reopened questions, batch sizing and sort-size
analysis over logged query plans, and incremental member scoring, in batch
and as Structured Streaming jobs.

Operators take and return DataFrames; reads and writes stay at the edges
(``strata.sources``), and ready-made jobs that read a dump folder live in
``strata.jobs``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs", "session"]

"""peerlens: Spark analytics for peer-to-peer coding schools.

Students (peers) review each other's tasks, an automated test stage re-checks
some of them, passed checks earn XP, every review moves one point from the
reviewed peer to the reviewer, and a turnstile logs campus visits.  The
package loads and validates those tables, applies review events in batches or
as streams, and answers questions about balances, progress, prerequisites,
recommendations, success streaks and attendance.

Layout:

* ``sources``   -- reading the domain tables, CSV import / export, bulk load.
* ``functions`` -- reusable column expressions (blocks, percentages, states)
  and small DataFrame helpers (id de-duplication, dense numbering).
* ``operators`` -- the data work, as functions from DataFrames to DataFrames.
* ``plans``     -- jobs that read a table folder, run operators and, where a
  job publishes something, write it; each takes ``(spark, base_path)``.
* ``streaming`` -- Structured Streaming versions of the write operators.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

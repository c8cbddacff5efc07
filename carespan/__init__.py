"""carespan: whole-population clinical resource jobs on Apache Spark.

The library turns the relational tables of an outpatient health record
(people, patients, providers, facilities, encounters, insurance policies,
provider schedules, social and problem-list history) into flat and nested
resources for every patient at once, and audits the source data they are
built from.  Every job is a DataFrame plan: Catalyst prunes columns, pushes
filters into the Parquet scan and chooses join strategies; no job runs
Python code per row.

Layout:
    sources    declared table schemas, readers, ingest checks and sinks
    functions  Column expressions that normalise dirty values
    operators  reusable table operators (filters, lookups, ranking, pivots,
               nesting, calendars)
    plans      the resource and audit jobs
    streaming  incremental versions of jobs over a growing source table
    jobs       one (spark, location) entry point per job
"""

__all__ = ["jobs"]

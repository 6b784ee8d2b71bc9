"""shoplake: Spark jobs for an auto-parts and repair shop's sales lake.

The package turns raw sales snapshots, CSV order feeds and a change feed into
curated, keyed, partitioned tables, and answers the shop's order, service and
revenue reports on top of them.  Everything is expressed with DataFrame and
Spark SQL operators so that Catalyst plans the work and it scales out with
the cluster.

Layout:

* ``functions``  - column expressions: money and date parsing, seeded draws.
* ``sources``    - readers and writers: Parquet snapshots, CSV text, JDBC,
                   partitioned curated tables, the table catalog.
* ``operators``  - DataFrame-in, DataFrame-out building blocks: latest row
                   per key, upserts and change application, data-quality
                   checks, gapless numbering, sampling, generation, faults.
* ``plans``      - whole jobs and reports over the sales model; each public
                   function of the form ``f(spark, source_dir)`` reads the raw
                   tables under ``source_dir`` and returns a DataFrame.
* ``streaming``  - Structured Streaming jobs for arriving files and changes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""adtrail: Spark DataFrame jobs for advertising reports and web-traffic data.

The library turns nested ad-report exports into flat, typed, partitioned tables;
attributes and sections page traffic from its URLs; enriches traffic with
user-agent families; keeps first-seen identity maps; audits daily partitions;
computes exact grouped products; profiles and checks table quality; and fits
clustering and topic models.  Every job is a composition of DataFrame
operations that Spark plans and distributes.

Layout:

- ``adtrail.functions``: column expressions (cleaning, naming, URLs, agents).
- ``adtrail.operators``: DataFrame -> DataFrame building blocks.
- ``adtrail.sources``: readers and writers.
- ``adtrail.plans``: end-to-end jobs, each taking ``(spark, tables_dir)``.
- ``adtrail.streaming``: the same jobs fed by Structured Streaming.
"""

__version__ = "0.1.0"

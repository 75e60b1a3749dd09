"""dockscope: Spark-native analytics for station-availability feeds.

A bike-share network reports dock status as semicolon-delimited text lines,
one file per day and collector.  dockscope turns that feed into answers:
which stations run empty most often, when they do, how long stock-outs last,
what each delivered file contained, and the same rankings per micro-batch as
new files arrive.  Everything is expressed with DataFrames, Spark SQL
functions and Structured Streaming so that Catalyst plans the work and it
scales with the cluster.

Layout:

* ``dockscope.functions`` -- column expressions (field split, stock-out
  predicate, wall-clock time parse, weekday-hour slot, name normalisation).
* ``dockscope.sources`` -- readers for the feed (Parquet table or raw text
  files) and the side tables, and writers for results.
* ``dockscope.operators`` -- reusable DataFrame -> DataFrame steps: parsing,
  counting, shares, ranking, episode building, sketches.
* ``dockscope.plans`` -- the batch jobs, each a function of
  ``(spark, tables_dir)``.
* ``dockscope.streaming`` -- the streaming jobs over a folder of arriving
  feed files.
"""

__version__ = "0.1.0"

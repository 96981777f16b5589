"""hitflow: route, audit and analyse web-hit records on Spark.

Web hits ``(app, uri, ip, timestamp)`` are published as JSON to a shared
topic, routed from there to one topic per application (keyed by URI and
stamped with the payload's event time) and reported by a second consumer.
This package expresses every step of that flow, and the audits a data team
runs over it, as DataFrame functions and Spark jobs:

* ``hitflow.functions`` - column expressions: strict JSON decoding, event
  time parsing and formatting, the murmur2 key partitioner, topic names and
  printable payloads.
* ``hitflow.sources`` - explicit schemas and readers for the stored tables,
  the Parquet topic store and the optional Kafka column mapping.
* ``hitflow.operators`` - ``DataFrame -> DataFrame`` transformations.
* ``hitflow.plans`` - runnable jobs taking ``(spark, tables_dir)`` that read
  the tables, write their stores and return the result.
* ``hitflow.streaming`` - Structured Streaming versions of the router, the
  reporter, the publisher and the running counts.
"""

__version__ = "0.1.0"

"""quarry: batch ingestion and streaming telemetry analytics on Spark.

The package turns paged character API responses into a typed catalog (through
an Avro staging extract), turns exported sensor CSV lines into JSON reading
messages, and decodes a broker stream of sensor messages into a hot-readings
table and windowed temperature averages, with watermarks and checkpointed
recovery.  Every operator is a DataFrame -> DataFrame function built from
Spark SQL expressions, so Catalyst plans it and it runs the same on a laptop
and on a cluster.

Layout:
    functions/  column expressions (number text, flags, JSON payloads, time)
    sources/    readers and writers (tables, Avro, CSV export files, streams)
    operators/  batch operators over readings, CSV lines, pages and the catalog
    plans/      end-to-end batch jobs that write tables
    streaming/  Structured Streaming jobs with checkpoints
    runs/       runnable queries taking (spark, data_dir)
"""

__version__ = "0.1.0"

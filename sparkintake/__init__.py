"""Schema-driven ingestion and data quality on Spark.

Raw deliveries (delimited, fixed-width, compressed, control-character,
JSON, XML, columnar and mainframe files) are read, stripped of headers and
footers, split, normalised, tagged, parsed, validated against a target
schema, gated on an error threshold, protected (row hash, encryption) and
written to files, catalog tables or databases, in batches or as a stream.
"""

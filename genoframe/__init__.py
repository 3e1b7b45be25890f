"""genoframe: genomic interval and sequence analytics as Spark DataFrame jobs.

Modules:

- ``functions``: column expressions (BED parsing, overlap tests, line classes).
- ``sources``: readers and writers for BED, FASTA, read files, manifests and text.
- ``operators``: DataFrame -> DataFrame building blocks (overlap joins,
  sequence extraction, k-mer counting, distributed ranking and running sums).
- ``plans``: end-to-end jobs over a folder of raw tables.
- ``streaming``: Structured Streaming jobs over landing read files and manifests.
"""

__version__ = "0.1.0"

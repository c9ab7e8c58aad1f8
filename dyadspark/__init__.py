"""dyadspark: Spark jobs for curating and preparing a corpus of recorded two-person conversations.

The package is a set of plain functions from DataFrames to DataFrames. They chain with
``DataFrame.transform`` and never pull data to the driver. Subpackages:

* ``functions`` - column expressions for recording ids, keys, paths and null spellings, plus the
  small per-row helpers (WAV, NPZ, resampling) used inside Arrow-batched stages.
* ``sources`` - readers for the catalog, dimension tables, key lists, store listings, documents,
  local download folders and tar shards.
* ``operators`` - catalog queries, selection and sampling, curation, manifests and audio work.
* ``sinks`` - per-row file writers that write under a temporary name and rename.
* ``plans`` - end-to-end jobs that take a SparkSession and a data folder.
* ``streaming`` - incremental versions of the catalog grouping and local pair discovery.
"""

__version__ = "0.1.0"

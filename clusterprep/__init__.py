"""clusterprep: text, review-feature and k-means jobs as Spark DataFrame plans.

The package turns plain text into word counts and chunks, raw product reviews
into scaled numeric features, feature JSON into keyed vectors, and vectors into
k-means clusters. Every operator takes and returns DataFrames (or Columns) and
runs on the caller's SparkSession; nothing is collected to the driver except
bounded results such as k cluster centres or a one-row set of bounds.

Layout:

- ``functions``  Column expressions (tokens, UTF-16 length, time flags, vector maths).
- ``sources``    readers and writers (text trees, JSON lines, vectors, centre history).
- ``operators``  table operations (word count, chunking, review features, k-means).
- ``plans``      end-to-end jobs that read named tables from a folder.
- ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

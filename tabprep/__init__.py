"""tabprep: Spark jobs that take raw crowdfunding exports, land-cover survey cells and
text files through cleaning, profiling, feature extraction and model training.

Everything is a plain function over Spark DataFrames (or Columns) so that jobs compose
with ``DataFrame.transform`` and run unchanged from a laptop to a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

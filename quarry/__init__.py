"""quarry: batch analytics and data mining as composable Spark DataFrame operators.

Subpackages:
  sources    -- table readers with fixed schemas, text-file readers and writers, round stores
  functions  -- column expressions (tokenisers, vector distances, string rules)
  operators  -- DataFrame-to-DataFrame operators (relational, text, graph, clustering, ...)
  plans      -- end-to-end jobs over the project tables: read, run operators, write results
  streaming  -- Structured Streaming jobs over arriving files
"""

__version__ = "0.1.0"

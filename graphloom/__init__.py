"""graphloom: linked data and edge tables to measured, laid-out graphs on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   parse raw inputs (edge-list lines, RDF dumps, link dumps, GraphML
                elements, random-graph sweeps) into typed tables.
* ``functions`` column expressions shared by the jobs (term cleaning, keyed
                randomness, number parsing).
* ``operators`` graph measures, PageRank, triangles, neighbourhoods, force layout,
                reified-graph building and triple-pattern matching.
* ``sinks``     row builders and writers for the viewer formats.
* ``plans``     end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` Structured Streaming versions of the incremental jobs.

Every graph operator is keyed by a graph column (``graph_id`` by default), so one
set of Spark jobs processes a whole collection of graphs at once.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]

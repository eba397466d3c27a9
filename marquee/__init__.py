"""marquee: movie documents and link-graph ranking as Spark DataFrame jobs.

Three families of jobs share this package:

* documents - parse five ragged, comma-separated movie files, keep the latest
  record per id, and denormalize them into one nested document per movie
  (embedded cast and directors), stored for fast lookup by title;
* link graph - parse a white-space separated edge list and rank its vertices
  with a stay / follow / teleport PageRank (5% / 85% / 10%), plus degree,
  adjacency and audit reports;
* rank reports - load rank and name text as typed tables, answer lookups in
  SQL and export ranks joined to names as CSV.

Everything is expressed with the DataFrame / SQL API so Catalyst plans it and
the work runs distributed; no Python UDF sits on a hot path.
"""

__version__ = "0.1.0"

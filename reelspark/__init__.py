"""reelspark: a PySpark library for a film catalogue.

It cleans and loads incoming movie and link files idempotently, enriches person
ids from a detail service into Parquet, checks keys and constraints, answers
search, join, aggregate and top-N questions, computes the small tables behind
charts, and scores films with a saved MLlib pipeline.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own DataFrame API, so
Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"

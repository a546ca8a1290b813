"""welfarecast: small-area living-standard estimates from call detail records, on Spark.

The package turns raw call detail records (CDRs) and regional covariates into one
welfare prediction per administrative region:

* ``sources`` reads the raw tables with declared schemas and writes stage outputs.
* ``functions`` holds column expressions (night window, haversine distance, ...) and
  small scalar helpers (tail probabilities).
* ``operators`` holds the DataFrame operators: call cleaning, usage / mobility / social
  features, tower and region roll-ups, census shares, principal components, model
  preparation, contiguity weights and spatial regression.
* ``plans`` composes operators into the end-to-end jobs and table-level queries.
* ``streaming`` keeps clean calls and per-subscriber features current from a file stream.
"""

__version__ = "0.1.0"

"""smogline: air-quality and weather ingestion and analytics on Spark.

The package turns raw JSON responses of air-quality, weather and station
feeds, landed one row per request, into typed readings and the two products
of the ingestion:

* the **snapshot**: per location, the latest current air reading joined to the
  latest current weather reading when the two lie within six hours;
* the **daily history**: per location and local day, mean hourly pollutant
  levels joined to daily weather.

Around them sit the extract jobs (distributed requests and landing), the
warehouse sinks (append, upsert, rewrite), data-quality reports, analytics
over the daily history, and Structured Streaming versions of the main jobs.

Everything is expressed with the DataFrame API so that Catalyst and adaptive
query execution choose the physical plan; the only Python that runs on
executors is the HTTP transport of the extract jobs.
"""

__version__ = "0.1.0"

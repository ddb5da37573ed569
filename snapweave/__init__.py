"""snapweave: publishable data snapshots from tabular exports, built on Spark.

The library turns the saved-query exports of a daycare waiting list (demand,
enrolment and places per school and grade, a list of status dates, the school
directory and its contact numbers) into the documents a static site serves:

* a JSON document keyed by school code with every demand, enrolment and places
  measure per grade and a freshness stamp;
* a GeoJSON map of the located schools with their ordered contact numbers;
* a totals report for the run log.

Every step is a DataFrame transformation with built-in Spark expressions, so the
same code runs on a laptop and on a cluster. Packages:

``sources``    reading exports (CSV folders, JSON arrays, Parquet tables)
``functions``  column expressions (number coercion, JSON text, GeoJSON parts)
``operators``  DataFrame to DataFrame steps (pivots, totals, ordered lists, joins)
``plans``      the queries and end-to-end jobs built from them
"""

__version__ = "0.1.0"

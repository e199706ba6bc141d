"""recordflow: Spark jobs for a JSON record service and its request logs.

The package works on six related resource tables (users, posts, comments,
albums, photos, todos), a key/value settings table, write-request logs and
HTTP request logs.  Every job is a lazy DataFrame plan; nothing is collected
to the Spark driver.

Subpackages:

* ``sources``   -- reading and writing tables, JSON collections and stores.
* ``functions`` -- column expressions: ASCII case folding, IP parsing, JSON checks.
* ``operators`` -- DataFrame-to-DataFrame operators (query, reports, validation,
  change sets, request-log enrichment, the rate limiter).
* ``plans``     -- named jobs of the form ``job(spark, root)`` over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the request-log jobs.
"""

__all__ = ["model", "session"]

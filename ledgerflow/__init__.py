"""ledgerflow: validate, throttle and settle account-to-account transfers with Spark.

The library turns a transfer request topic, an account change feed, a settled-transfer
ledger and a log of minimum-balance rules into decisions, balances and reports. Every job
is a DataFrame plan (or a Structured Streaming query) so that it runs unchanged from a
laptop to a large cluster.

Layout:

* ``sources``   -- reading the stored tables and message topics, decoding and encoding
* ``functions`` -- column expressions shared by many jobs (money, blank tests, formats)
* ``operators`` -- reusable distributed operators (ordered scans, throttling, as-of
  lookups, graph algorithms, sketches)
* ``plans``     -- the batch jobs, one function per report or pipeline
* ``streaming`` -- the continuous forms of the jobs
"""

__all__ = ["session", "schemas"]

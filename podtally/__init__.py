"""podtally: podcast download counting on Apache Spark.

Raw HTTP access logs from podcast hosts become auditable download counts:
logs are normalised and validated, datacenter addresses and bots are removed,
client addresses are pseudonymised, the listening app is identified, and each
listener, agent and episode is counted once per day.  Every step is a plain
``DataFrame -> DataFrame`` function so that jobs can be composed freely.

Subpackages:

* ``functions``  column expressions (addresses, times, numbers, text, keys)
* ``sources``    readers and writers (CSV/JSON logs, exchange files, reports,
                 the user-agent catalog and the datacenter range list)
* ``operators``  table-level operators (denylist, agent labelling, download
                 counting, reports, look-back, pairs, sketches, audits)
* ``plans``      composite jobs (prepare, report job, merge, end to end) and
                 the per-table-folder job entry points
* ``streaming``  Structured Streaming forms of prepare and download counting
"""

__version__ = "0.1.0"

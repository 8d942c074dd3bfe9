"""fleetwx: electric-vehicle fleet efficiency joined with local weather, on Spark.

The package lands weather API responses and fleet records idempotently, gates
them with audited data-quality checks, joins vehicles to the weather of their
city on their operating day and publishes vehicle facts, regional summaries and
charging-capacity signals.  Every transformation is a DataFrame function, so
Catalyst plans the whole chain; I/O lives in ``fleetwx.sources`` and the jobs
that tie steps together live in ``fleetwx.plans``.
"""

__version__ = "0.1.0"

"""certlake: building energy-certificate registers as Spark DataFrame jobs.

The package turns raw certificate registers (England & Wales and Scottish
domestic, non-domestic and display certificates) into clean, located,
published tables.  Every public function is either a column expression
(``certlake.functions``), a ``DataFrame -> DataFrame`` operator
(``certlake.operators``), a source/sink (``certlake.sources``), an end-to-end
job (``certlake.plans``) or a Structured Streaming job (``certlake.streaming``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

"""shopcast: retail demand, store and inventory analytics as Spark DataFrame jobs.

The package is organised by role:

- ``sources``    declared schemas, checked readers and writers for the retail tables;
- ``functions``  column expressions (calendar fields, lenient parsing, JSON items,
                 statistical distribution tails evaluated on aggregated rows);
- ``operators``  DataFrame-in, DataFrame-out building blocks (cleaning, features,
                 profiling, preparation, store and inventory analytics, ledgers,
                 model evaluation and statistical comparison, forecasting);
- ``plans``      named jobs that read the tables from a folder and compose operators;
- ``streaming``  Structured Streaming versions of the jobs that must stay current.
"""

from shopcast.session import build_session

__all__ = ["build_session"]

"""jobprep: Spark jobs that turn landed job postings into data fit for machine learning.

Each operator is a plain function ``DataFrame -> DataFrame`` with column names as
parameters, so operators chain with ``DataFrame.transform``.  Jobs in
``jobprep.plans`` read a folder of Parquet tables and compose the operators.
"""

__all__ = ["context", "functions", "operators", "plans", "sources", "streaming"]

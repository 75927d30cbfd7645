"""cardrisk: card-transaction fraud scoring and risk analytics on Apache Spark.

The package cleans and enriches transaction feeds, scores them with a blend of
rule risk and a logistic fraud model, and derives the reporting tables an
analyst needs (KPIs, rankings, trends, review queues, findings).  Every
operator is a ``DataFrame -> DataFrame`` function or a ``Column`` builder, so
Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"

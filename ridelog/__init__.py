"""ridelog: event-log, delivery and trip analytics as Spark DataFrame jobs.

The library reads record logs (topic, partition, offset envelopes), checks
them against strict data contracts, derives new facts that keep their source
coordinate, audits logs for gaps, copies, lag and skew, summarises producer
delivery benchmarks, and runs event-time windows, stream joins, pricing and
risk scoring. Every operator is a plain ``DataFrame -> DataFrame`` function;
``ridelog.plans`` wires operators to named tables into runnable jobs.
"""

__all__ = ["session"]

"""Skew-resistant query plan helpers shared by the operators.

No table is assumed to be small. A join side is broadcast only after Spark has checked its size
against ``spark.sql.autoBroadcastJoinThreshold``, or if its row count is known or bounded.
"""

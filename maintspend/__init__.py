"""Maintenance-spend analytics on Spark.

Flattens service-order extracts into one fact table of order items, keeps it in
sync, derives price benchmarks and savings, and answers the dashboard and report
questions (KPI evolution, traffic-light scoring, leakage of scheduled work into
repair orders, review logs, option lists, exports) as DataFrame jobs.
"""

from maintspend.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]

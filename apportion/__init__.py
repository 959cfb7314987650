"""Shared-cost allocation and ledger auditing on Spark.

Expenses of cost centers are split across program cohorts by dated percentage
rules; the resulting shares form an allocation ledger that the reports audit.
Every job is a DataFrame plan over the stored tables.
"""

from apportion.model import Dataset
from apportion.session import build_session, scratch_root
from apportion.sources.tables import read_dataset, read_feed

__all__ = ["Dataset", "build_session", "scratch_root", "read_dataset", "read_feed"]

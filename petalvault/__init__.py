"""Encrypted ETL for flat tables on Apache Spark.

CSV files are downloaded into a landing folder, filtered to one label, encrypted cell by cell,
stored as CSV and as a catalog table, summarised as chart data and published as JSON messages.
"""

from petalvault.functions.keys import Key, KeyRing
from petalvault.layout import FLOWERS, Layout

__all__ = ["FLOWERS", "Key", "KeyRing", "Layout"]
__version__ = "0.1.0"

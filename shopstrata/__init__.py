"""Bronze, silver and gold tables for an online marketplace, on stock Apache Spark."""

from shopstrata.session import build_session
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import Dataset, Manifest

__all__ = ["Dataset", "Lakehouse", "Manifest", "build_session"]

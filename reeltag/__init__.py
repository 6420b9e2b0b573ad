"""Multi-label genre classification of film catalogues on Apache Spark."""

from reeltag.catalogue import Catalogue
from reeltag.config import Hashing, ReportStyle, RunOptions

__all__ = ["Catalogue", "Hashing", "ReportStyle", "RunOptions"]

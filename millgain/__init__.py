"""Use Spark to measure grinding mill throughput gains when operators act on advice."""

from millgain.schemas import SchemaError
from millgain.settings import Settings, ThresholdBand
from millgain.sources.plant import Plant
from millgain.sources.registry import Mill, MillRegistry, Mills

__all__ = [
    "Mill",
    "MillRegistry",
    "Mills",
    "Plant",
    "SchemaError",
    "Settings",
    "ThresholdBand",
]

"""Reading sources and publishing models.

``read_source`` reads a raw table with its declared schema and rejects a
missing or retyped column; ``load_seed`` reads a headed CSV file byte for
byte; ``publish_table`` and ``publish_view`` place a model in an
environment's layer.
"""

from martkit.sources.readers import SourceSet, load_seed, read_source
from martkit.sources.catalog import (
    layer_database,
    publish_table,
    publish_view,
    table_location,
)

__all__ = [
    "SourceSet",
    "load_seed",
    "read_source",
    "layer_database",
    "publish_table",
    "publish_view",
    "table_location",
]

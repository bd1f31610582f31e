"""Sources and sinks: declared-schema readers, the layer store, export and landed payloads."""

from skyfare.sources.layers import Layers
from skyfare.sources.tables import SourceTables

__all__ = ["Layers", "SourceTables"]

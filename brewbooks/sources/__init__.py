"""Sources and sinks: export readers and the layered table store."""

from brewbooks.sources.exports import EXPORTS, REQUIRED, MissingColumnError, export_path, load_export, raw_export, read_export, typed_export
from brewbooks.sources.tables import LAYERS, SchemaChangeError, Warehouse

__all__ = [
    "EXPORTS",
    "LAYERS",
    "REQUIRED",
    "MissingColumnError",
    "SchemaChangeError",
    "Warehouse",
    "export_path",
    "load_export",
    "raw_export",
    "read_export",
    "typed_export",
]

"""Table sources: declared schemas, the batch catalog and streaming readers."""

from quayside.sources.schemas import ENTRY_KEYS, LINKS, REQUIRED, SCHEMAS, TABLE_NAMES
from quayside.sources.tables import Source, Tables, as_tables, conform

__all__ = ["ENTRY_KEYS", "LINKS", "REQUIRED", "SCHEMAS", "TABLE_NAMES", "Source", "Tables",
           "as_tables", "conform"]

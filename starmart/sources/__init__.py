"""Sources and sinks: staged files, source extracts, warehouse tables."""

from starmart.sources.files import read_delimited
from starmart.sources.transit import TransitSources, read_transit_sources
from starmart.sources.warehouse import Warehouse, fresh_folder, shared_dir

__all__ = [
    "TransitSources",
    "Warehouse",
    "fresh_folder",
    "read_delimited",
    "read_transit_sources",
    "shared_dir",
]

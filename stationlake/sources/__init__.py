"""Sources: export lines and files, and the warehouse tables."""

from stationlake.sources.exports import ExportCatalog, export_catalog

__all__ = ["ExportCatalog", "export_catalog"]

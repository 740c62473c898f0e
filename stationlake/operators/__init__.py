"""DataFrame -> DataFrame steps.  Each takes already-read DataFrames (or an
:class:`~stationlake.sources.exports.ExportCatalog`) and returns a lazily
planned DataFrame; nothing here collects rows to the driver."""

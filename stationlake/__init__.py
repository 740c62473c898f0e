"""Spark-native engine for weather-station CSV exports.

The package reads two-section station exports (a station header and rows, one
blank line, then an observation header and rows), reconciles their differing
headers, and builds the warehouse tables and reports from them:

* ``sources``    -- reading export lines, export files and warehouse tables
* ``functions``  -- column expressions: numbers, times, hashes, labels, JSON
* ``operators``  -- DataFrame -> DataFrame steps (stations, metrics, anomalies,
                    profiles, reports, audits, upserts)
* ``plans``      -- end-to-end jobs (ETL, anomaly scoring, profiling, reporting)
* ``streaming``  -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"

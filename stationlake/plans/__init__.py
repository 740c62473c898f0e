"""End-to-end jobs.  Every job reads its tables from a data folder holding
``<table>.parquet`` (the stored warehouse tables and the delivered export
lines) and returns a DataFrame; load jobs also write their outputs."""

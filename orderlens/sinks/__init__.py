"""Writers: CSV/JSON/Parquet exports, day-partition refresh, run tables, workbooks."""

"""Writers of the lake: whole-table Parquet and monthly snapshots."""

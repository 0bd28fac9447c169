"""Where results are kept: staging areas and keyed tables, as Parquet folders, in a database or in a catalog."""

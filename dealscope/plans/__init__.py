"""Jobs that read a folder of Parquet tables and compose the operators into results."""

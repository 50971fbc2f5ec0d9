"""Sources and sinks: Parquet tables of raw lines, and line-oriented text files."""

"""Reports on the warehouse's fact and summary tables. Each takes DataFrames, materialized or computed on the fly."""

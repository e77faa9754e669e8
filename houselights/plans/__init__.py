"""ETL jobs that read sources or warehouse tables, apply operators and write the results for the selected days."""

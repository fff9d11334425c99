-- uses: cleaning_run_metrics
SELECT * FROM cleaning_run_metrics

"""End-to-end plans: functions of (spark, data_dir) that read the stored
tables and return the result of one analysis as a lazy DataFrame, plus jobs
that also write their outputs."""

"""One function per warehouse output, taking (spark, source_dir), and runnable batch jobs."""

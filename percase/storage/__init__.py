"""Storage for job output: CSV exchange files, report parts and incrementally merged tables."""

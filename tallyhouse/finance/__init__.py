"""Cost, profit and cash reporting. Throughout this package, missing costs stay null and are never treated as zero."""

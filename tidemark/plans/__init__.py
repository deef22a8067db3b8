"""Jobs that read and write lake tables, report their results, and can be rerun after an interruption."""

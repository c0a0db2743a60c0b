"""End-to-end batch jobs. Each persists its results and can be rerun after an interruption."""

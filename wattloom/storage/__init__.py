"""Table storage that supports in-place updates and resuming interrupted jobs."""

"""Reports, publishing, backfills and the run entry points."""

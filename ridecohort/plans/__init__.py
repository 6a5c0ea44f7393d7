"""Plans: runnable jobs, backfills and reports over a warehouse folder."""

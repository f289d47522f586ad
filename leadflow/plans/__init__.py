"""Jobs over a folder of CRM extracts: one function per report, plus the
writing jobs (loaders, export, publishing, backfill, refresh)."""

"""Structured Streaming versions of the monitoring, validation, ingest and
feature jobs.  Every query keeps its progress and state in a checkpoint under
the shared checkpoint folder, so a stopped query resumes without loss or
double counting."""

"""Job functions by name, for tests that run every job with a check statement."""

from screenprep import jobs
from screenprep.streaming import ingest

STREAMING = {
    "streaming_validated_ingest": ingest.validated_ingest_job,
    "streaming_response_upsert": ingest.response_upsert_job,
    "streaming_first_seen_pairs": ingest.first_seen_pairs_job,
    "daily_load_counts": ingest.daily_load_counts_job,
    "late_arrivals_report": ingest.late_arrivals_job,
}


def job(name):
    if name in STREAMING:
        return STREAMING[name]
    return getattr(jobs, name)

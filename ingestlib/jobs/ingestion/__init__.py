"""Cross-service ingestion jobs: specs, the table catalogue, raw API pages, source plugins and data quality checks."""

from ingestlib.jobs.ingestion.catalogue_sync import (
    api_field_profile,
    full_catalogue_sync,
)
from ingestlib.jobs.ingestion.pages import (
    api_call_health,
    next_cursors,
    unpack_envelopes,
)
from ingestlib.jobs.ingestion.people import people_across_sources
from ingestlib.jobs.ingestion.plugin_reads import (
    source_plugin_batch_read,
    source_plugin_stream_read,
)
from ingestlib.jobs.ingestion.quality import connector_quality_report
from ingestlib.jobs.ingestion.scheduled_runs import scheduled_runs_change_feed
from ingestlib.jobs.ingestion.source_checks import source_contract_report
from ingestlib.jobs.ingestion.spec_run import ingest_spec_run, matrix_spec_run

__all__ = [
    "api_call_health",
    "api_field_profile",
    "connector_quality_report",
    "full_catalogue_sync",
    "ingest_spec_run",
    "matrix_spec_run",
    "next_cursors",
    "people_across_sources",
    "scheduled_runs_change_feed",
    "source_contract_report",
    "source_plugin_batch_read",
    "source_plugin_stream_read",
    "unpack_envelopes",
]

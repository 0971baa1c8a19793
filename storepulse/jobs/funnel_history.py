"""Resumable, batched backfill of the funnel for every stored weekly export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.funnel import store_funnel
from storepulse.sources.sheets import LEADS, VISITS
from storepulse.sources.uploads import FOLDER_KEY, Uploads
from storepulse.storage.table_set import TableSet, partitioned_write

HISTORY_TABLE = "funnel_history"
SKIPPED_TABLE = "skipped_folders"


class FunnelHistory:
    """A table of funnels by zone and week.

    Each week is committed with a fingerprint of its source uploads in the table metadata. This acts
    as a checkpoint: a week is rebuilt only if a file has been uploaded for it since.
    """

    def __init__(self, tables: TableSet):
        self.tables = tables

    def read(self) -> DataFrame:
        """Read the funnels of all committed weeks."""
        return self.tables.read(HISTORY_TABLE)

    def pending(self, uploads: Uploads) -> dict[date, str]:
        """Return the upload fingerprint of each week that needs to be built, oldest first."""
        fingerprint_expr = F.expr(
            "count(*) || ':' || bit_xor(xxhash64(file_id, subido))"
        )
        weeks = uploads.files.groupBy("semana").agg(fingerprint_expr).collect()
        committed = self.tables.notes(HISTORY_TABLE)
        return {
            week: fingerprint
            for week, fingerprint in sorted(weeks)
            if committed.get(str(week)) != fingerprint
        }

    def backfill(
        self, uploads: Uploads, max_weeks: int | None = None, weeks_per_commit: int = 4
    ) -> list[date]:
        """Build the pending weeks, or only the oldest `max_weeks`, and return the weeks built.

        An interrupted run loses progress on at most `weeks_per_commit` weeks.
        """
        pending_weeks = list(self.pending(uploads).items())[:max_weeks]
        for start in range(0, len(pending_weeks), weeks_per_commit):
            self._publish(
                uploads, dict(pending_weeks[start : start + weeks_per_commit])
            )
        if HISTORY_TABLE not in self.tables:
            self._publish(uploads, {})
        return [week for week, _ in pending_weeks]

    def _publish(self, uploads: Uploads, weeks: dict[date, str]) -> None:
        fingerprints = {str(week): fingerprint for week, fingerprint in weeks.items()}
        uploads = uploads.of_weeks(weeks)
        valid_uploads = uploads.select(uploads.usable_folders())
        funnel = store_funnel(
            valid_uploads.records(LEADS), valid_uploads.records(VISITS), FOLDER_KEY
        )
        self.tables.commit(
            {
                HISTORY_TABLE: partitioned_write(funnel, "semana", weeks).noting(
                    **fingerprints
                ),
                SKIPPED_TABLE: partitioned_write(uploads.faults(), "semana", weeks),
            }
        )

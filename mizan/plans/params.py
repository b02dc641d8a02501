"""Run parameters of the weekly job and its reports.

Reports depend on a reporting instant and loads on a run id. The shipped
jobs use one fixed weekly run so that their results are reproducible;
callers of the operators pass their own values.
"""

from __future__ import annotations

REPORT_AS_OF = "2026-07-01 00:00:00"
RUN_ID = "run-2026-07-01"
SYNC_RUN_ID = "sync-2026-07-01"

"""Reconcile double-entry books against bank settlement feeds on Apache Spark."""

from tieout.errors import BrokenBooks, InputRefused, InvalidRows
from tieout.plans.reconciliation import Reconciliation, reconcile, reconcile_folder
from tieout.plans.reports import write_reports
from tieout.scratch import scratch_scope

__all__ = [
    "BrokenBooks",
    "InputRefused",
    "InvalidRows",
    "Reconciliation",
    "reconcile",
    "reconcile_folder",
    "scratch_scope",
    "write_reports",
]

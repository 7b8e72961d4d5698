"""Batch plans over the stored layers and ready-to-run jobs over a trip dataset folder."""

from tripforge.plans.backfill import backfill_layers, quarantine_rejected, reconcile_layer_counts

__all__ = ["backfill_layers", "quarantine_rejected", "reconcile_layer_counts"]

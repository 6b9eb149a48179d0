"""Batch operators over the log and the cluster metadata tables."""

"""Behavioural profiles: contact logs aggregated to one row per lead."""

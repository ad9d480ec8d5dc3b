"""Reusable table operators: ordered roll-ups, parent/children attach, bounded
chunks, size-checked lookup joins, an expiring key-value table and connected
components."""

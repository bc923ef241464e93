"""The warehouse and its reports, composed from the generic operators.

- ``staging``: clean and canonicalize the feed; quarantine rejects.
- ``latest``: one authoritative row per case and offense code.
- ``dimensions``: calendar, hour, place, offense and resolution.
- ``fact``: the offense fact and the flat reporting mart.
- ``quality``: the 25 data checks.
- ``warehouse``: full builds, landing merges and incremental refreshes.
- ``analytics``: trends, top places and categories, outcomes, time profiles.
- ``profiling``: grain, dedup and key-integrity audits.
- ``history``: resolution validity intervals per offense.
- ``changes``: rehearsal change batches.
"""

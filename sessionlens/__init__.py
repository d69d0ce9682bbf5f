"""sessionlens: Spark jobs for home-physiotherapy exercise sessions.

The library rolls raw exercise attempts up into one feature row per
session, checks and compares feature tables, renders follow-up prompts
from session features, asks a caller-supplied chat model for messages and
accounts for tokens and cost. Every job is a DataFrame plan over whole
tables.

Packages: ``sources`` (reading, typing, stored queries, sinks and the
versioned store), ``operators`` (features, ranking, quality, comparison,
lookups, reports, estimates), ``functions`` (value printing, templates,
prompts, tokens, cost), ``plans`` (end-to-end jobs and the per-folder
reports) and ``streaming`` (streams folded into stored tables).
"""

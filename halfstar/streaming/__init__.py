"""Structured Streaming jobs over the files that arrive in ``rating_events`` and ``rating_lines``.

Each run processes the files added since the last run with the same ``output_dir``, then stops
and returns the stored result. Results do not depend on arrival order, micro-batch boundaries
or restarts, and late events are never dropped.
"""

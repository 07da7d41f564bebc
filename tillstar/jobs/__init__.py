"""Jobs that write tables. Each returns a report and is safe to interrupt at any point and rerun.

A job reads from ``source`` and writes to ``target``, which may be the same warehouse.
"""

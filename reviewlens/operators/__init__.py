"""DataFrame-to-DataFrame operators of the review workload.

Operators are lazy: they never start a session, collect rows or print.
Only the few that must size a table before broadcasting it, or checkpoint
positions before reusing them, run a job while building their plan.
"""

"""Generic DataFrame operators with no traffic-specific logic.

All of them tolerate heavy key skew: groups are either pre-aggregated before the shuffle or split
across many tasks, so no single task has to process a whole group.
"""

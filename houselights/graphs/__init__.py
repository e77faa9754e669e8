"""Graph analytics over pages, accounts, devices and streams.

Iterative jobs write their state to the shared checkpoint directory, so losing an executor costs at most one iteration.
"""

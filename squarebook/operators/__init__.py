"""The trading desk's business logic as DataFrame transformations. Nothing in this package writes to a table.

The main pipeline is ``feeds`` -> ``trades`` -> ``positions`` -> ``reconciliation`` and ``alerts``, and the event
pipeline is ``messages`` -> ``ledger``. Both build on the domain-independent modules ``ranking``, ``lookup``,
``slices``, ``running`` and ``cooldown``, which prevent skewed keys from overloading a single task.
"""

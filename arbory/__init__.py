"""arbory: hierarchy maintenance on Spark.

A hierarchy is kept as a log of "the parent of *child* is now *parent*" edits.
From that log arbory computes every node's ancestor path (its lineage), each
parent's set of direct children and the history of moves, and keeps them
current as subtrees move, parents arrive late or bad edits create cycles.
Batch, incremental and streaming runs give the same paths.
"""

from arbory.constants import ROOT, UNDEFINED

__all__ = ["ROOT", "UNDEFINED"]

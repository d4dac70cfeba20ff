"""Sentinel ids and status values shared by every job."""

# The parent id of a top-level node; never part of a lineage.
ROOT = "__root__"
# Marks unknown ancestry at the head of a lineage.
UNDEFINED = "__undef__"

# Status of a resolved node.
ROOTED = "rooted"
UNDEF_STATUS = "undefined"
CYCLE = "cycle"

# Kinds of lineage seeds: nodes whose path is known without recursion.
SEED_ROOT = "root"
SEED_SELF = "self"
SEED_MISSING = "missing"

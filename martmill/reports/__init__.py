"""The six report marts and the analytical queries built on them.

Every mart pre-aggregates the fact table by one dimension key before joining. The fact table is
scanned once and its raw rows are never shuffled. This also avoids join skew: even a hot key with a
third of all sales is reduced to a single row.

The queries need a mart's columns but not its rank, so they accept either a published mart or the
unranked totals, which are cheaper to compute.
"""

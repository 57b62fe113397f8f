"""Keeping facts and marts current as extract files arrive.

Both facts are "latest version wins" tables, so an upsert is a merge that
keeps, per grain, the better of the stored and the incoming row.  That merge
is associative, commutative and idempotent: files may arrive late, in any
batch grouping, or be replayed after a restart, and the stored result is
always the full-rebuild result.
"""

"""costweave: cloud cost allocation on Spark.

From monthly billing line items it repairs missing project tags, classifies
usage, spreads reservation fees and untagged spend over the projects that
should bear them, and keeps a history table in which final invoices replace
estimates. From inventory snapshots it reports reservation coverage, network
exposure and mis-tagged volumes.

Every operator is a DataFrame -> DataFrame function that handles all months,
payers and accounts in one plan; I/O happens only in ``sources`` and in the
publishing steps of ``plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

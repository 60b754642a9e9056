"""vigil: a bank-transaction warehouse and fraud report built on Spark.

Daily file drops (transactions, terminal snapshots, passport blacklists) and
operational source tables (cards, accounts, clients) are staged, loaded into
current-state (SCD1) and versioned (SCD2) dimensions and append-only facts,
and scanned by fraud rules whose hits form a daily report.

Every operator is a function from DataFrames to a DataFrame; I/O stays at the
edges (``vigil.sources``) and whole jobs live in ``vigil.plans``.
"""

__all__ = ["config", "schemas", "session"]

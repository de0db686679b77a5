"""Ready-made jobs and reports for the ledger dataset, which ``plans.ledger`` describes.

Every plan is a function of a session and the dataset's folder, and returns a DataFrame. A plan
that writes also takes a ``lake``; without one it works in a new scratch lake.

Beside each module, a ``*_sql`` module states the same results as plain DuckDB SQL. That is a
second, independent definition to check the plans against, and no plan uses it.
"""

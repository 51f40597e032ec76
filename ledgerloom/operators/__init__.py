"""DataFrame-to-DataFrame transformations.

The analyses take a *ledger*: a DataFrame with the six standard fields and a ``txn_id`` for
ordering. Their ``keys`` argument lists the columns that identify a ledger, by default the account.
"""

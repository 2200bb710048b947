"""cardlake: a Spark-native card-transaction warehouse with a fraud report.

The library loads the daily feeds of a card-processing business (transaction
text files, terminal and passport-blacklist workbooks, and full extracts of the
client, account and card tables), keeps type-2 histories of the four
dimensions, loads transaction and blacklist facts exactly once, and reports four
fraud patterns.  Every operator is a function from DataFrames to a DataFrame so
that Catalyst plans the whole job; input and output live in ``sources`` and
``plans``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

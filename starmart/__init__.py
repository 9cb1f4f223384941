"""starmart: a Spark-native sales-order star-schema refresh.

Raw order lines (zipped CSV exports or already-landed bronze rows) are cleaned
into a silver order-line table, upserted by business key, turned into customer,
product and date dimensions plus a fact table with exact decimal amounts, and
published to warehouse tables.  Every step is a DataFrame -> DataFrame function
so it can be composed, tested and planned by Catalyst as one query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]

"""shoppulse: web-shop event analytics on Spark.

From click, order and payment events, as stored tables or as streams, it computes
order counts, revenue and average order value per user, conversion rates per user
and per marketing channel, keeps them current as keyed changelogs and served
tables, produces sorted reports, and rolls up broker metrics over time.
"""

__version__ = "0.1.0"

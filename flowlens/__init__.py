"""flowlens: network-flow analytics and denial-of-service detection on Spark.

Packets become bidirectional flows and per-flow features; labelled flow exports
are profiled, cleaned and balanced into training tables; MLlib classifiers are
selected, trained and compared; and scored traffic feeds record, alert and
dashboard tables.  Every operator takes and returns DataFrames.
"""

__all__ = ["session", "schemas"]

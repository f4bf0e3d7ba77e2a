"""Spark-native maintenance of a versioned address and building register.

The register arrives in monthly deliveries that repeat records.  This
package de-duplicates deliveries incrementally, archives superseded rows,
selects the records valid at an instant, resolves addresses through their
street, town, municipality and province, dissolves administrative
boundaries, builds geocoding and search tables and keeps an audited ledger
of deliveries.  Every operator is a function from DataFrames to DataFrames;
only ``sources.store``, ``plans`` and ``streaming`` write.
"""

__all__ = ["spec"]

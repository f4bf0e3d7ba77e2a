"""Publishing derived tables: dense gid, refresh number, new snapshot."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresreg.operators.ordering import number_rows_by
from adresreg.sources.store import Store


def numbered(rows: DataFrame, order: Sequence[str | Column], refresh_no: int | None = None,
             materialize=None) -> DataFrame:
    """``rows`` with a dense gid in ``order`` and, when given, ``refresh_no``
    in front."""
    cols = rows.columns
    out = number_rows_by(rows, order, materialize=materialize)
    lead = [F.lit(refresh_no).cast("int").alias("refresh_no")] if refresh_no is not None else []
    return out.select(*lead, "gid", *cols)


def publish_numbered(store: Store, name: str, rows: DataFrame, order: Sequence[str | Column],
                     refresh_no: int, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Number ``rows``, stamp them and publish them as a new snapshot of
    ``name``; readers of the previous snapshot are not disturbed.  Columns
    that ``finish`` adds to the numbered rows are not moved when these are sorted."""
    # The ordered rows are written once as a working version; numbering and
    # the published snapshot both read that version.
    ordered = numbered(rows, order, refresh_no,
                       materialize=lambda df: store.publish(f"_ordered_{name}", df, note=f"refresh {refresh_no}"))
    return store.publish(name, finish(ordered) if finish else ordered, note=f"refresh {refresh_no}")

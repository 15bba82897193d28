"""Text normalisation that Spark's built-in functions lack (Unicode NFC).

``address_key`` is an Arrow-batched pandas UDF; it is applied to distinct
addresses only, after a partial aggregation, never once per listing row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_address(text: str | None) -> str | None:
    """NFC form, Unicode lower case, outer white space trimmed, inner runs as one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


@F.pandas_udf(T.StringType())
def address_key(addresses: pd.Series) -> pd.Series:
    """Spelling-insensitive key of an address (case, Unicode form, white space)."""
    return addresses.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split())
    )


def _ship_by_value() -> None:
    """Let executors unpickle the UDF without this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

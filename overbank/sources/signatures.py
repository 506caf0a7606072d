"""Input fingerprints that jobs use to check whether stored results are still valid."""

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from overbank import __version__


def rows_digest(*columns: Column | str) -> Column:
    """Return an order-independent aggregate hash of ``columns`` over all rows, including duplicates."""
    return xxhash64(count("*"), F.sum(xxhash64(*columns).cast("decimal(38, 0)")))


def compute_signature(dfs: Sequence[DataFrame], *settings: object) -> str:
    """Hash the DataFrames' column names and contents, the settings and the library version."""
    digests = (df.agg(lit(index), rows_digest("*")) for index, df in enumerate(dfs))
    content_hashes = sorted(map(tuple, reduce(DataFrame.union, digests).collect()))
    columns = [df.columns for df in dfs]
    return hashlib.sha256(
        repr((__version__, columns, content_hashes, settings)).encode()
    ).hexdigest()[:24]

"""Build range predicates over a batch's keys for Parquet data skipping.

With a single min/max range, one late-arriving event could force a scan of the entire history.
Instead, keys are bucketed and the range is split at the largest gaps between non-empty buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32

_NUM_BUCKETS = 4096
_LOGIN_PREFIX_BYTES = 4

KeyBounds = tuple[int | None, int | None]


def _string_literal(text: str) -> str:
    return f"string(X'{text.encode().hex()}')"


@dataclass(frozen=True)
class KeyScale:
    """Maps keys to numeric positions for bucketing. ``position`` may return null.

    Ranges are split by position but bounded by actual key values, so a poor mapping only widens
    them and never excludes a key. ``encode`` converts a key so it can be collected to the driver
    losslessly, and ``literal`` formats the collected value as a SQL literal.
    """

    position: Callable[[Column], Column]
    encode: Callable[[Column], Column] = F.lit
    literal: Callable[[Any], str] = _string_literal

    def span(self, column: str) -> Column:
        """Return an aggregate expression for the minimum and maximum position."""
        position = self.position(F.col(column))
        return F.struct(F.min(position), F.max(position))

    def covering(self, df: DataFrame, column: str, key_bounds: KeyBounds) -> Column:
        """Build a predicate matching all keys in ``column``. ``key_bounds`` may be approximate."""
        key = F.col(column)
        low, high = (F.lit(bound).cast("double") for bound in key_bounds)
        bucket = F.width_bucket(
            self.position(key).cast("double"), low, high, _NUM_BUCKETS
        )
        by_bucket = df.groupBy(F.coalesce(bucket, F.lit(-_NUM_BUCKETS)))
        buckets = sorted(
            by_bucket.agg(self.encode(F.min(key)), self.encode(F.max(key))).collect()
        )
        gaps = [
            (curr[0] - prev[0], i)
            for i, (prev, curr) in enumerate(pairwise(buckets), 1)
        ]
        splits = sorted(i for gap, i in sorted(gaps)[1 - MAX_RANGES :] if gap > 1)
        groups = [
            buckets[start:end]
            for start, end in pairwise([0, *splits, len(buckets)])
            if buckets
        ]
        ranges = (
            (min(b[1] for b in group), max(b[2] for b in group)) for group in groups
        )
        template = f"`{column}` >= {{}} AND `{column}` <= {{}}"
        predicates = (template.format(*map(self.literal, bounds)) for bounds in ranges)
        return F.expr(" OR ".join(predicates) or "false")


def _prefix_to_bigint(text: Column) -> Column:
    hex_prefix = F.rpad(F.hex(text), 2 * _LOGIN_PREFIX_BYTES, "0")
    return F.conv(hex_prefix, 16, 10).cast("bigint")


ID_SCALE = KeyScale(lambda event_id: event_id.try_cast("bigint"))
LOGIN_SCALE = KeyScale(_prefix_to_bigint)
TIMESTAMP_SCALE = KeyScale(F.unix_micros, F.unix_micros, "timestamp_micros({}L)".format)

"""Backfill the bot flag on stored events when the bot patterns change."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.logins import looks_like_bot
from forgelens.store.layout import rewrite_events
from forgelens.store.scratch import save
from forgelens.store.versions import Store
from forgelens.tables import EVENTS

_BOT_PATTERNS_PROPERTY = "bot_patterns"


def find_bot_flag_changes(events: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the logins whose bot flag would change, with the new flag and affected row count."""
    new_bot_flag = looks_like_bot("actor_login", patterns)
    return (
        events.filter(new_bot_flag != F.col("is_bot"))
        .groupBy("actor_login", new_bot_flag.alias("is_bot"))
        .agg(F.count("*").alias("changed_rows"))
    )


def reflag_bots(store: Store, patterns: Sequence[str]) -> DataFrame:
    """Recompute ``is_bot`` and return the changes. Events are only rewritten if a flag changes.

    The patterns are saved in the store's properties and also apply to all subsequent loads.
    """
    with store.change() as transaction:
        transaction.properties[_BOT_PATTERNS_PROPERTY] = list(patterns)
        events = transaction.read(EVENTS)
        flag_changes = save(find_bot_flag_changes(events, patterns))
        if flag_changes.count:
            rewrite_events(
                transaction, apply_stored_bot_patterns(events, transaction.properties)
            )
    return flag_changes.rows


def apply_stored_bot_patterns(
    events: DataFrame, properties: Mapping[str, Any]
) -> DataFrame:
    """Recompute ``is_bot`` using the patterns in the store's properties, if set."""
    if _BOT_PATTERNS_PROPERTY not in properties:
        return events
    return events.withColumn(
        "is_bot", looks_like_bot("actor_login", properties[_BOT_PATTERNS_PROPERTY])
    )

"""Replacing personal data with keyed surrogates, in built-in functions only.

A surrogate has the type, format, script and gender of what it replaces, so the text still reads
naturally. One entity gets the same surrogate in the whole corpus, however it is written, and two
entities never get the same one.
"""

from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm.entities import (
    ENTITY_TYPES,
    KeyedRandom,
    dispatch_by_entity_type,
    interleave,
    classify_mention,
    may_contain_entities,
    build_mention_pattern,
)
from forgelens.llm.frames import let, unused_column_name, text_or_empty
from forgelens.operators.joins import lookup_join, prefilter_by_batch_keys
from forgelens.operators.ranking import first_per_key
from forgelens.store.scratch import materialize, save

MAX_ATTEMPTS = 64

_ENTITY_KEY = ["kind", "value"]


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct ``kind`` and ``value`` a ``surrogate``.

    Every entity proposes one, derived from the key and its value. A proposal fails if it is a real
    value of that kind in ``entities``, is already given, or is also made by a smaller value. Those
    that fail try again with the next. Given names are only exchanged among themselves.

    Raises ``RuntimeError`` if some format is so full that ``MAX_ATTEMPTS`` do not suffice.
    """
    if not key:
        raise ValueError("a key is needed")
    # Query plans show their constants, so they get a derived key and not the caller's secret.
    derived = sha256(f"surrogates|{key}".encode()).hexdigest()
    dice = KeyedRandom(derived, F.concat_ws(":", *_ENTITY_KEY), F.col("attempt"))
    proposal = dispatch_by_entity_type(
        F.col("kind"), lambda kind: kind.invent(F.col("value"), dice)
    )

    waiting = save(entities.select(*_ENTITY_KEY).dropna().distinct())
    real = waiting.rows.filter(
        F.col("kind").isin([k.name for k in ENTITY_TYPES if k.identifying])
    )
    taken, given = real.toDF("kind", "surrogate"), []
    for attempt in range(MAX_ATTEMPTS):
        numbered = waiting.rows.withColumn("attempt", F.lit(attempt))
        with save(
            numbered.select(*_ENTITY_KEY, proposal.alias("surrogate"))
        ) as proposed:
            in_the_way = prefilter_by_batch_keys(
                taken, proposed.rows, taken.columns, proposed.count
            )
            free = proposed.rows.join(in_the_way, taken.columns, "left_anti")
            accepted = save(first_per_key(free, taken.columns, ["value"]))
        given.append(accepted.rows)
        if accepted.count == waiting.count:
            return reduce(DataFrame.unionByName, given)
        taken = taken.unionByName(accepted.rows.drop("value"))
        waiting = save(waiting.rows.join(accepted.rows, _ENTITY_KEY, "left_anti"))
    raise RuntimeError(f"no free surrogate was found for {waiting.count} entities")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite each whole ``text`` with surrogates, and count them in ``n_replaced``.

    It finds email and IP addresses, telephone, card and US social security numbers, European
    IBANs, and names in Latin, Cyrillic and Greek script. The same key and corpus give the same
    result. In another corpus an entity keeps its surrogate too, unless it collides in one of them.

    A text without personal data is unchanged, be it null, empty or very long. Every row is
    returned, whatever its ``doc_id``, and repeated rows get the same text. Of entities that tie for
    a surrogate, the smaller value gets it. An empty table stays empty. Other columns are kept,
    except one named ``n_replaced``.

    Only the documents with a match are shuffled. They and the table of surrogates are written to
    the shared scratch folder, so run this in a ``scratch_scope`` to leave no real values there.
    Whoever can read the query plans can test guesses, so guard event logs like the key.
    """
    docs = docs.drop("n_replaced")
    suspect = may_contain_entities(text_or_empty())
    work = unused_column_name(docs.columns)
    cut = let(
        build_mention_pattern(F.col("text")),
        lambda pattern: F.struct(
            F.split("text", pattern).alias("gaps"),
            F.regexp_extract_all("text", pattern, 0).alias("mentions"),
        ),
    )
    # Once written, the row numbers hold for all readers.
    numbered = docs.filter(suspect).withColumn(work, F.monotonically_increasing_id())
    found = materialize(numbered.withColumn("text", cut))

    mentions = found.select(
        F.col(work).alias("row"),
        F.posexplode("text.mentions").alias("place", "mention"),
    )
    new = unused_column_name([*docs.columns, work])
    replacements = _build_replacements(mentions, key).toDF(work, new)
    rewritten = found.join(replacements, work, "left").withColumns(
        {
            "text": interleave(
                F.col("text.gaps"), F.coalesce(F.col(new)["texts"], F.array())
            ),
            "n_replaced": F.coalesce(F.col(new)["count"], F.lit(0)),
        }
    )
    untouched = docs.filter(~suspect).withColumn("n_replaced", F.lit(0).cast("bigint"))
    return untouched.union(rewritten.drop(work, new))


def _build_replacements(mentions: DataFrame, key: str) -> DataFrame:
    """Each ``row`` with a struct of its mentions' new ``texts`` and the ``count`` of changes."""
    kind = F.col("kind")
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    typed = mentions.withColumn("kind", classify_mention(mention))
    valued = materialize(
        typed.withColumn(
            "value", dispatch_by_entity_type(kind, lambda k: k.value(mention))
        )
    )
    matched = lookup_join(valued, assign_surrogates(valued, key), _ENTITY_KEY, "left")
    written = F.when(
        surrogate.isNotNull(),
        dispatch_by_entity_type(kind, lambda k: k.write(mention, surrogate)),
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("place", F.coalesce(written, mention).alias("text")))
    )
    return matched.groupBy("row").agg(
        F.struct(in_order["text"].alias("texts"), F.count(surrogate).alias("count"))
    )

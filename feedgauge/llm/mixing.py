"""Mix data sources according to target weights, using only DataFrame functions.

Each source's documents are sorted by hash into a deterministic pseudorandom order. The mix includes as many full epochs
of a source as its word budget allows, then samples documents in that order until the budget is met exactly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.tables import stored, with_prefix_sums
from feedgauge.llm.words import NON_WHITESPACE_PATTERN, truncate_to_words, word_count
from feedgauge.operators.joins import lookup_join


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for mixing sources.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled over the sources
    in code point order, nulls last. The total budget is `share` times the corpus word count, allocated by weight. Each
    source is capped at `max_epochs` epochs, and any shortfall is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "Expected some weights, none of them nor the share negative, and one epoch or more."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words each row of `docs` contributes to the mix, including repeats.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, followed by the ``source``, its number of
    full ``epochs``, the ``remainder`` of its budget after those epochs, the row's hash ``key`` and its word ``offset``
    in the source's sampling order. For each source, ``taken`` sums to the rounded target.

    Null or blank texts have size 0 and contribute nothing; long texts are counted in full. Null is treated as a regular
    source. Duplicate rows and rows with a null id are included. Rows with the same key are ordered by size and can span
    tasks, so hot keys do not cause skew. Empty input returns no rows, and other columns are ignored.
    """
    doc_sizes = stored(
        docs.select(
            "doc_id",
            _source_column(),
            word_count("text").alias("size"),
            _sampling_key(config),
            _place(),
        )
    )
    budgets = stored(_compute_source_budgets(doc_sizes, config))
    ordered = with_prefix_sums(
        doc_sizes, ["key", "size", "place"], {"offset": F.col("size")}, by=["source"]
    )
    sampled_words = F.col("epochs") * F.col("size") + _clamp(
        F.col("remainder") - F.col("offset"), F.col("size")
    )
    plan = lookup_join(ordered, budgets, ["source"], salt_by=["key"]).withColumn(
        "taken", sampled_words
    )
    detail_columns = "source", "epochs", "remainder", "key", "offset"
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", *detail_columns
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row of `docs`, with all its columns, once per sampled copy.

    The copy that exhausts a source's budget is truncated after the last sampled word, and its ``n_chars`` is updated if
    that column exists. Texts with no words are dropped. Each source's plan reduces to a cutoff key, so only texts with
    that key are shuffled, unless there are too many sources to broadcast.
    """
    by_key = plan_mix(docs, config).groupBy(
        "source", "epochs", "remainder", F.col("key").alias("cut")
    )
    spans = by_key.agg(
        (F.col("remainder") - F.min("offset")).alias("left"),
        F.sum("size").alias("size"),
    )
    cutoffs = stored(
        spans.filter(F.col("left").between(0, F.col("size") - 1)).select(
            "source", "epochs", "cut", "left"
        )
    )
    keyed = docs.filter(F.col("text").rlike(NON_WHITESPACE_PATTERN)).select(
        F.struct("*").alias("row"), _source_column(), _sampling_key(config)
    )
    joined = lookup_join(keyed, cutoffs, ["source"], salt_by=["key"])

    n_copies = (F.col("epochs") + (F.col("key") < F.col("cut")).cast("long")).cast(
        "int"
    )
    full_copies = joined.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("row.*")

    text, size = F.col("row.text"), F.col("size")
    at_cutoff = joined.filter(F.col("key") == F.col("cut"))
    tied_rows = stored(
        at_cutoff.select(
            "row", "source", "left", word_count(text).alias("size"), _place()
        )
    )
    ordered = with_prefix_sums(
        tied_rows, ["size", F.xxhash64(text), "place"], {"offset": size}, by=["source"]
    )
    allocated = ordered.withColumn(
        "words", _clamp(F.col("left") - F.col("offset"), size)
    )
    truncated_text = F.when(
        F.col("words") < size, truncate_to_words(text, F.col("words"))
    ).otherwise(text)
    updated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    return full_copies.union(
        allocated.filter(F.col("words") > 0)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _compute_source_budgets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and ``remainder``.

    Targets are allocated by water-filling: each is the smaller of the source's limit and its weight times a common
    level. With sources sorted by the level at which they saturate, each prefix of saturated sources implies a level for
    the rest, and the maximum of these is the solution.
    """
    sources = stored(
        _with_weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            config.weights,
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    limit = size * config.max_epochs
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum(size)), F.zeroifnull(F.sum(weight))
    ).first()
    sum_columns = {"full_words": limit, "full_weight": weight}
    cumulative = with_prefix_sums(
        sources.filter(weight > 0), [limit / weight, "source"], sum_columns
    )
    implied_level = (config.share * total_words - F.col("full_words")) / F.greatest(
        total_weight - F.col("full_weight"), weight
    )
    level = cumulative.agg(F.max(implied_level)).first()[0] or 0.0
    target = F.least(limit.cast("double"), weight * level)
    budget = F.round(target).cast("long")
    remainder = F.zeroifnull(F.try_mod(budget, size))
    epochs = F.zeroifnull(F.try_divide(budget - remainder, size)).cast("long")
    return sources.select(
        "source",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        remainder.alias("remainder"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = with_prefix_sums(
        stored(sources), [F.col("source").asc_nulls_last()], {"rank": F.lit(1)}
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", F.get(weight_array, (F.col("rank") % len(weights)).cast("int"))
    ).drop("rank")


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _sampling_key(config: MixConfig) -> Column:
    return F.xxhash64(
        F.lit(config.seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    ).alias("key")


def _place() -> Column:
    """Return a unique tiebreaker so identical rows can span range partitions. Materialize it before sorting on it."""
    return F.monotonically_increasing_id().alias("place")


def _clamp(value: Column, upper_bound: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0)), upper_bound)

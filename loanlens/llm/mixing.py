"""Mix sources according to target weights, using fixed-size blocks.

Each source is treated as a cyclic word stream: its documents concatenated in a seeded order. Blocks
are allocated to sources with the Sainte-Laguë highest-quotient method. Allocations never decrease as
the total grows, so evaluating them at each shard boundary gives integer per-shard quotas without
accumulating rounding error. A source's stream is split into consecutive blocks, and a seeded
permutation selects the blocks that fill each shard's quota.

A source's last block is truncated to meet its target. As a result, no document is repeated until
its entire source has been read, and at most one document per source is truncated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from loanlens.llm.frames import (
    pack_carry_columns,
    index_array,
    words_with_whitespace,
    unpack_carry_columns,
    word_count,
    word_span,
)
from loanlens.operators.ordering import row_numbers, running_totals
from loanlens.runtime import (
    broadcast_if_small,
    checkpoint_table,
    checkpoint_and_aggregate,
)

# Running totals use 2**ARC_BITS hash buckets ("arcs") per source to keep window partitions small.
ARC_BITS = 16

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` maps sources to weights; unlisted sources get zero. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. The mix contains `budget` times the
    corpus word count. No source is read more than `max_epochs` times; any shortfall is redistributed
    to the other sources by weight. Shards get equal numbers of blocks of `block_words` words.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    n_shards: int = 16
    block_words: int = 2048
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns with `size`, `source_size`, `target`, `taken` and `draws`.

    Sizes are in words, and `target` is per source. A draw is one use of the document: its `epoch`,
    the number of leading `words` used, and its `parts` split at block boundaries, each with its
    `start` in the document, `words`, `block` and `shard`. `taken` is the total words drawn.

    Null or empty text has size 0 and no draws; long text has as many parts as needed. Null is
    treated as its own source. Duplicate rows are separate documents. Quotient ties go to the earlier
    source. Empty input returns no rows. The plan depends on the seed, not on partitioning. Output
    columns overwrite carry columns of the same name.
    """
    sort_key = xxhash64(lit(config.seed), "doc_id", "text")
    rows = pack_carry_columns(
        docs,
        carry,
        source=struct(isnull("source").alias("is_null"), col("source").alias("name")),
        size=word_count(col("text")),
        order=sort_key,
        arc=shiftright(sort_key, 64 - ARC_BITS),
    )
    buckets = checkpoint_table(
        rows.groupBy("source", "arc").agg(F.sum("size").alias("words"))
    )
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = _with_weights(sources, config.weights)
    targets = capped_targets(weighted, config.budget, config.max_epochs)
    targets = targets.withColumn("due", F.round("target").cast("long"))
    blocks_expr = f"(due + {config.block_words - 1}) DIV {config.block_words}"
    n_blocks = targets.selectExpr(f"sum({blocks_expr})").first()[0] or 0

    parties = targets.selectExpr(
        "source AS party", f"{blocks_expr} AS votes", f"{blocks_expr} AS max_seats"
    )
    shard_ends = [
        n_blocks * (shard + 1) // config.n_shards for shard in range(config.n_shards)
    ]
    quotas = allocate_sainte_lague(parties, shard_ends).selectExpr(
        "party AS source", "seats AS blocks_so_far"
    )
    source_plans = broadcast_if_small(targets.join(quotas, "source"))

    bucket_offsets = running_totals(buckets, ["source"], ["arc"], ["words"]).selectExpr(
        "source", "arc", "words_so_far - words AS arc_start"
    )
    bucket_window = (
        Window.partitionBy("source", "arc")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    planned = (
        rows.join(bucket_offsets, ["source", "arc"])
        .withColumn(
            "start", col("arc_start") + F.sum("size").over(bucket_window) - col("size")
        )
        .join(source_plans, "source")
        .withColumn("draws", _document_draws(config))
        .withColumn(
            "taken", expr("aggregate(draws.words, 0L, (total, n) -> total + n)")
        )
    )
    return unpack_carry_columns(
        planned, "size", "source_size", "target", "taken", "draws"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Apply `plan_mix`, returning one row per draw with the draw's fields and a `document` struct.

    The document's text is truncated to the number of words drawn.
    """
    doc_struct = struct("*").alias("document")
    plan = plan_mix(
        docs.select("doc_id", "text", "source", doc_struct), config, ["document"]
    )
    draws = plan.select("document", "size", inline("draws"))
    text = col("document.text")
    truncated = when(col("words") < col("size"), word_span(text, lit(0), col("words")))
    document = col("document").withField("text", truncated.otherwise(text))
    return draws.withColumn("document", document).drop("size")


def split_into_shards(draws: DataFrame) -> DataFrame:
    """Explode `mix_documents` rows into parts, each with its own `text`, to be written by `shard`.

    Each part retains the document's `doc_id` and `source`.
    """

    def with_text(part: Column) -> Column:
        part_words = F.slice(
            "spaced", part["start"].cast("int") + 1, part["words"].cast("int")
        )
        return part.withField("text", array_join(part_words, ""))

    tokens = words_with_whitespace(col("document.text")).alias("spaced")
    tokenized = draws.select(
        "document.doc_id", "document.source", "epoch", "parts", tokens
    )
    return tokenized.select(
        "doc_id", "source", "epoch", inline(transform("parts", with_text))
    )


def capped_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute the `target` word count of each `source` from its `source_size` and `weight`.

    Targets are proportional to weights, up to each source's cap. Sources are sorted by how soon
    they reach the cap. Each yields a candidate rate (words per unit of weight) by assuming that all
    earlier sources are capped and the rest share the remaining budget. No candidate exceeds the
    true rate and one equals it, so the maximum is correct.
    """
    size_per_weight = try_divide("source_size", "weight")
    supplies = sources.selectExpr(
        "*", f"IF(weight > 0, source_size * {max_epochs}, 0) AS supply"
    )
    sum_columns = ["source_size", "supply", "weight"]
    ordered = running_totals(supplies, [], [size_per_weight, "source"], sum_columns)
    remaining_words = expr(f"{budget}D * source_size_total - (supply_so_far - supply)")
    remaining_weight = expr("weight_total - weight_so_far + weight")
    ordered, stats = checkpoint_and_aggregate(
        ordered, rate=F.max(try_divide(remaining_words, remaining_weight))
    )
    target = least(col("weight") * (stats["rate"] or 0.0), col("supply").cast("double"))
    return ordered.select("source", "source_size", target.alias("target"))


def allocate_sainte_lague(parties: DataFrame, house_sizes: Sequence[int]) -> DataFrame:
    """Allocate `seats` to each `party` from its `votes` and `max_seats`, for every house size.

    Seats go to the highest quotients votes / (2 * seats held + 1), with ties broken by ascending
    party. Rounding changes an allocation by at most half a seat, so the last winning quotient lies
    in a narrow range. Only quotients in that range are ranked: a few per party, regardless of house
    size. The range is widened as long as caps leave seats unfilled that another party could take.
    """
    has_votes = col("votes") > 0
    n_parties, total_votes, capacity = (
        parties.filter(has_votes)
        .agg(F.count("*"), F.sum("votes"), F.sum("max_seats"))
        .first()
    )
    capped_sizes = array(
        *(lit(min(size, capacity or 0)).cast("long") for size in house_sizes)
    )
    entries = parties.select("*", posexplode(capped_sizes).alias("house", "house_size"))

    def estimate_seats(house_size: Column) -> Column:
        rounded = floor(col("votes") / (total_votes or 1.0) * house_size + 0.5)
        return greatest(least(rounded, "max_seats"), lit(0))

    margin = n_parties / 2 + 1
    entries = entries.withColumn("sure", estimate_seats(col("house_size") - margin))
    while True:
        bounds = entries.withColumn("most", estimate_seats(col("house_size") + margin))
        seat_totals = bounds.groupBy("house", "house_size").agg(
            F.sum("most").alias("seats")
        )
        if not seat_totals.filter("seats < house_size").count():
            break
        margin *= 2

    # Collapse a party's guaranteed seats into one row that ranks above every individual seat.
    candidates = bounds.select(
        "*", explode(sequence("sure", "most")).alias("seat")
    ).selectExpr(
        "party",
        "house",
        "house_size",
        "IF(seat = sure, sure, 1) AS n",
        "IF(seat = sure, double('inf'), votes / (2 * seat - 1)) AS quotient",
    )
    ranked = running_totals(candidates, ["house"], [-col("quotient"), "party"], ["n"])
    seats_won = F.sum(when(col("n_so_far") <= col("house_size"), col("n")).otherwise(0))
    by_house = sort_array(collect_list(struct("house", "seats")))
    return (
        ranked.repartition("party")
        .groupBy("party", "house")
        .agg(seats_won.alias("seats"))
        .groupBy("party")
        .agg(by_house["seats"].alias("seats"))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup = map_from_arrays(
            lit(list(by_name)).cast("array<string>"),
            lit(list(by_name.values())).cast("array<double>"),
        )
        weight = when(col("source.is_null"), float(weights.get(None, 0))).otherwise(
            coalesce(try_element_at(lookup, col("source.name")), lit(0.0))
        )
        return sources.withColumn("weight", weight)
    ranked = row_numbers(sources, [], ["source"], "rank")
    index = (col("rank") % len(weights)).cast("int")
    return ranked.withColumn("weight", lit([float(w) for w in weights])[index]).drop(
        "rank"
    )


def _document_draws(config: MixConfig) -> Column:
    """Build the array of draws for a document at offset `start` in its source's word stream."""
    n_blocks = element_at("blocks_so_far", -1)
    block_size = lit(config.block_words)

    def stream_offset(epoch: Column) -> Column:
        return epoch * col("source_size") + col("start")

    def words_drawn(epoch: Column) -> Column:
        return least("size", col("due") - stream_offset(epoch))

    def build_part(epoch: Column, block: Column) -> Column:
        start = greatest(block * block_size - stream_offset(epoch), lit(0))
        end = least((block + 1) * block_size - stream_offset(epoch), words_drawn(epoch))
        permuted_block = _permute_index(
            block, n_blocks, xxhash64(lit(config.seed), "source")
        )
        shard = F.size(
            F.filter("blocks_so_far", lambda shard_end: shard_end <= permuted_block)
        )
        fields = {"start": start, "words": end - start, "block": block, "shard": shard}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def build_draw(epoch: Column) -> Column:
        bounds = (stream_offset(epoch), stream_offset(epoch) + words_drawn(epoch) - 1)
        blocks = sequence(
            *(call_function("div", bound, block_size) for bound in bounds)
        )
        parts = transform(blocks, lambda block: build_part(epoch, block))
        return struct(
            epoch.alias("epoch"),
            words_drawn(epoch).alias("words"),
            parts.alias("parts"),
        )

    epochs = F.filter(
        index_array(lit(config.max_epochs)), lambda epoch: words_drawn(epoch) > 0
    )
    return transform(epochs, build_draw)


def _permute_index(index: Column, count: Column, seed: Column) -> Column:
    """Apply a seeded permutation of 0 .. count - 1. The stride is a prime larger than any count."""
    stride = lit(2**61 - 1).cast("decimal(19, 0)")
    return pmod(index.cast("decimal(18, 0)") * stride + seed, count).cast("long")

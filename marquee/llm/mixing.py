"""Mixes documents from several sources to target weights.

The words of each source are packed into blocks of fixed length. Every source
gets as many slots of the output as its target asks for. The output consists
of shards; a pseudorandom permutation of all slots deals them to the shards, so
that each shard's counts by source are a multinomial draw whose totals come out
on target. Within a source, slots run through a pseudorandom permutation of its
block numbers, and through another one once all blocks are used. Slots and
blocks meet in a join on source and block number.

Permutations and order depend on the data only, so reruns agree. A null text
has no words, a null source is a source of its own, a null id is a value like
others, and repeated rows are separate documents. A document without words is
never taken. Without any words the mix is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import stored

#: Maximal runs without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words per block, and slots per output shard.
BLOCK_WORDS, SHARD_SLOTS = 128, 8192
#: Weights that sources take in turn, by name; sources without a name come last.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix per word of the input, and the most that one source may be repeated.
EPOCHS, MOST_REPEATS = 1.5, 2.0
#: Ranges into which each source is split to number its words, and slots that one row is expanded to.
RANGES, SLOT_GROUP = 65_536, 4096
#: Rounds of the pseudorandom permutation.
ROUNDS = 20


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def permuted(index: Column, size: Column, key: Column) -> Column:
    """The image of `index` in a pseudorandom permutation of 0 .. size-1 that `key` names.

    Swap-or-not shuffle: each round pairs the positions whose sum is a random
    number, modulo size, and a random bit of the pair says whether they swap.
    """

    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        swap = F.xxhash64(key, turn, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    rounds = F.array(*(F.lit(r) for r in range(ROUNDS)))
    return F.aggregate(rounds, index.cast("bigint"), swap_or_not)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words and target of each source: columns source_key, source_size, target.

    `sizes` has source_key and size. Targets share EPOCHS times all words by
    weight; what would exceed MOST_REPEATS times a source's words goes to the
    others by weight. That is one level of words per weight for all sources that
    stay below their limit, found here by going through the limits in order.
    """
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    turns = F.array(*(F.lit(float(w)) for w in weights))
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", turns[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))])
        .withColumn("limit", MOST_REPEATS * F.col("source_size"))
    )
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before, after = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    all_rows = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = EPOCHS * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    below_limit = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    return (
        sources.withColumn("level", left / F.sum("weight").over(after))
        .withColumn("shared", F.first(below_limit, ignorenulls=True).over(all_rows))
        .withColumn("target", F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), F.col("limit"))))
        .select("source_key", "source_size", "target")
    )


def _numbered(documents: DataFrame) -> DataFrame:
    """Documents (source_key, place, size, ...) with `first_word`, their first word's number in the source.

    A source's documents are ordered by `place`. Each of its RANGES ranges of
    places is added up first, so no task needs to see a whole source.
    """
    ranged = documents.withColumn("range", F.pmod(F.col("place"), F.lit(RANGES)))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("source_key", "range")
        .agg(F.sum("size").alias("range_size"))
        .select("source_key", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"))
    )
    within = Window.partitionBy("source_key", "range").orderBy("place", "size")
    before = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranged.join(starts, ["source_key", "range"])
        .withColumn("number", F.row_number().over(within))
        .withColumn("first_word", F.col("range_start") + F.coalesce(before, F.lit(0)))
        .drop("range_start")
    )


def drawn_slots(targets: DataFrame) -> DataFrame:
    """The mix as slots: shard, position, source_key and block.

    The slots come from a few rows, so Spark takes them for a small table; joins
    with them must name a strategy that doesn't broadcast them.
    """
    so_far = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        targets.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("bigint"))
        .withColumn("start", F.coalesce(F.sum("slots").over(so_far), F.lit(0)))
        .withColumn("total", F.sum("slots").over(Window.partitionBy(F.lit(0))))
        .where("slots > 0")
    )
    firsts = F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, F.lit(SLOT_GROUP).cast("bigint"))
    groups = counts.withColumn("first", F.explode(firsts))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = groups.repartition(tasks, "source_key", "first")
    last = F.least(F.col("first") + SLOT_GROUP, F.col("slots")) - 1
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return (
        groups.withColumn("slot", F.explode(F.sequence("first", last)))
        .withColumn("dealt", permuted(F.col("start") + F.col("slot"), F.col("total"), F.lit("shards")))
        .select(
            F.floor(F.col("dealt") / SHARD_SLOTS).alias("shard"),
            F.pmod("dealt", F.lit(SHARD_SLOTS)).alias("position"),
            "source_key",
            permuted(
                F.pmod("slot", "blocks"), F.col("blocks"), F.concat_ws("/", F.col("source_key"), turn.cast("string"))
            ).alias("block"),
        )
    )


def _pieces() -> Column:
    """For each block that a document reaches into: its number and the document's words in it."""
    block_of = lambda word: F.floor(word / BLOCK_WORDS)
    first, last = block_of(F.col("first_word")), block_of(F.col("first_word") + F.col("size") - 1)

    def piece(block: Column) -> Column:
        start = F.greatest(block * BLOCK_WORDS, F.col("first_word"))
        end = F.least((block + 1) * BLOCK_WORDS, F.col("first_word") + F.col("size"))
        return F.struct(block.alias("block"), start.alias("start"), (end - start).alias("words"))

    return F.when(F.col("size") > 0, F.transform(F.sequence(first, last), piece))


def _sized(documents: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return documents.select(
        "doc_id",
        _source_key(F.col("source")).alias("source_key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", text).alias("place"),
    )


def mix_report(documents: DataFrame) -> DataFrame:
    """How much of each document the mix takes.

    Columns: doc_id, size, source_size, target (its source's), taken (words in
    the mix, repeats counted).
    """
    sizes = stored(_sized(documents), "mix-sizes")
    targets = stored(source_targets(sizes), "mix-targets")
    uses = drawn_slots(targets).groupBy("source_key", "block").agg(F.count(F.lit(1)).alias("uses"))
    pieces = _numbered(sizes).withColumn("piece", F.explode_outer(_pieces())).withColumn("block", F.col("piece.block"))
    taken = (
        pieces.join(uses.hint("merge"), ["source_key", "block"], "left")
        .groupBy("source_key", "range", "number", "doc_id", "size")
        .agg(F.coalesce(F.sum(F.col("piece.words") * F.col("uses")), F.lit(0)).alias("taken"))
    )
    return taken.join(targets, "source_key").select("doc_id", "size", "source_size", "target", "taken")


def mixed_blocks(documents: DataFrame) -> DataFrame:
    """The mix itself, one row per slot.

    Columns: shard, position (together the order of the output), source, block,
    doc_ids (the documents in the block, in order), text (words joined by spaces).
    """
    sizes = _sized(documents)
    targets = stored(source_targets(sizes), "mix-targets")
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))
    texts = documents.select(
        "doc_id",
        "source",
        _source_key(F.col("source")).alias("source_key"),
        F.coalesce(words, F.array()).alias("words"),
        F.xxhash64("doc_id", F.col("text").cast("string")).alias("place"),
    ).withColumn("size", F.size("words").cast("bigint"))

    def cut(piece: Column) -> Column:
        first = (piece["start"] - F.col("first_word") + 1).cast("int")
        text = F.concat_ws(" ", F.slice("words", first, piece["words"].cast("int")))
        return F.struct(piece["block"].alias("block"), piece["start"].alias("start"), text.alias("text"))

    blocks = (
        _numbered(texts)
        .select("doc_id", "source", "source_key", F.explode(F.transform(_pieces(), cut)).alias("piece"))
        .groupBy("source_key", F.col("piece.block").alias("block"))
        .agg(
            F.first("source").alias("source"),
            F.array_sort(F.collect_list(F.struct("piece.start", "doc_id", "piece.text"))).alias("pieces"),
        )
    )
    return (
        drawn_slots(targets)
        .hint("merge")
        .join(blocks, ["source_key", "block"])
        .select(
            "shard",
            "position",
            "source",
            "block",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.concat_ws(" ", "pieces.text").alias("text"),
        )
    )

"""Mixing sources to target weights, with DataFrame functions only.

Each source's words are packed, document after document, into blocks of a
fixed number of words.  The mix is a number of slots per source.  A source's
slots fall on the output shards at random, so a shard's counts by source are
a multinomial draw, while the totals stay exact.  The n-th slot of a source
takes the block that a pseudorandom permutation of its blocks puts there, and
starts over after the last one, so no block is used a further time before all
others are.  Slots and documents meet in a join on the block's index.

A document's size is its number of words: runs of anything but ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.indexing import group_dense_index
from rowsmith.session import cut_lineage, with_row_key
from rowsmith.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 1 << 20
WEIGHTS = (5, 2, 1)
SHARE = 1.5
LARGEST_REPEAT = 2
# Slots that one row unfolds to.
SLOTS = 10_000
# Primes above any number of blocks, so multiplying by one permutes the blocks' indexes.
PRIMES = (2305843009213693951, 2305843009213693921, 2305843009213693907, 2305843009213693723)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(source, source_size, target): how many words the mix takes from each source.

    Sources in code point order, null last, have the given weights in turn
    and share ``share`` times all words.  No target exceeds LARGEST_REPEAT
    times its source; what is above goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                          .withColumn("weight", weight).withColumn("most", F.col("source_size") * LARGEST_REPEAT))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    each, full = 0.0, -1
    while True:
        # At a given number of words per unit of weight, the sources that reach their limit.
        reached = F.col("most") <= F.col("weight") * F.lit(each)
        state = sources.agg(F.count_if(reached), F.sum(F.when(reached, F.col("most"))),
                            F.sum(F.when(~reached, F.col("weight")))).first()
        if state[0] == full or not state[2]:
            break
        full, each = state[0], (wanted - (state[1] or 0)) / state[2]
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(each)))
    return sources.select("source", "source_size", target.alias("target"))


def _permuted(index: Column, count: Column, source: Column) -> Column:
    """A pseudorandom permutation of 0 .. count - 1 that depends on the source."""
    seed = F.xxhash64(F.lit("mix"), source)
    prime = F.element_at(F.array(*map(F.lit, PRIMES)), (F.pmod(seed, F.lit(len(PRIMES))) + 1).cast("int"))
    product = (prime % count).cast("decimal(19,0)") * index.cast("decimal(18,0)")
    return F.pmod((product % count.cast("decimal(19,0)")).cast("bigint") + F.pmod(seed, count), count)


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, key: str = "doc_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sizes, targets, taken) for documents with ``doc_id``, ``text`` and ``source``.

    ``taken`` has a row for each stretch of a document in the mix: ``shard``,
    ``doc_id``, ``turn`` (0 for the first use of the source's blocks),
    ``first_word`` from 0 and ``n_words``.  Documents without words take no
    part.  doc_id should be unique: rows that share one are mixed as if they
    were one document's versions.  The same rows give the same mix.

    With another ``key``, a column that is unique where doc_id isn't, ``sizes``
    and ``taken`` name documents by that.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    # Rows that share a doc_id are placed by their texts, since their keys may differ from run to run.
    order = ["doc_id"] if key == "doc_id" else ["doc_id", "digest", key]
    sizes = cut_lineage(docs.withColumn("digest", F.xxhash64("text")).select(*order, "source", size.alias("size")))
    targets = cut_lineage(source_targets(sizes)) if targets is None else targets
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    placed = group_dense_index(sizes.where("size > 0"), ["source"], order, "start", weight="size")
    last = F.col("start") + F.col("size") - 1
    pieces = (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS),
                                                              F.floor(last / BLOCK_WORDS))))
              .withColumn("begin", F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS))
              .withColumn("end", F.least(last + 1, (F.col("block") + 1) * BLOCK_WORDS))
              .select(F.xxhash64("source").alias("source_key"), "block", key,
                      (F.col("begin") - F.col("start")).alias("first_word"),
                      (F.col("begin") - F.col("block") * BLOCK_WORDS).alias("in_block"),
                      (F.col("end") - F.col("begin")).alias("n_words")))

    wanted = F.round("target").cast("bigint")
    turns = F.floor(wanted / F.col("source_size"))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    plan = (targets.where("target >= 0.5").withColumn("blocks", blocks)
            .withColumn("rest", wanted - turns * F.col("source_size"))
            .withColumn("n_slots", turns * blocks + F.ceil(F.col("rest") / BLOCK_WORDS))
            .where("n_slots > 0"))
    # Chunks of slots are dealt to a fixed number of tasks before they unfold.
    chunks = (plan.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n_slots") - 1) / SLOTS))))
              .repartition(tasks, "source", "chunk"))
    slots = chunks.withColumn("slot", F.explode(F.sequence(
        F.col("chunk") * SLOTS, F.least((F.col("chunk") + 1) * SLOTS, F.col("n_slots")) - 1)))
    words = F.when((F.col("slot") == F.col("n_slots") - 1) & (F.col("rest") > 0), (F.col("rest") - 1) % BLOCK_WORDS + 1)
    shards = targets.agg(F.ceil(F.sum("target") / SHARD_WORDS)).first()[0] or 1
    slots = slots.select(
        F.xxhash64("source").alias("source_key"),
        _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source")).alias("block"),
        F.floor(F.col("slot") / F.col("blocks")).cast("int").alias("turn"),
        F.pmod(F.xxhash64(F.lit("shard"), "source", "slot"), F.lit(shards)).alias("shard"),
        F.coalesce(words, F.lit(BLOCK_WORDS)).alias("words"))
    used = F.least(F.col("n_words"), F.col("words") - F.col("in_block"))
    # Spark judges the slots by the few rows they unfold from and would broadcast them all.
    taken = (slots.hint("merge").join(pieces, ["source_key", "block"]).where("in_block < words")
             .select("shard", key, "turn", "first_word", used.alias("n_words")))
    return sizes, targets, taken


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: one row for each document and turn, its text made of the words taken in that turn.

    ``n_chars`` is set to the new text's length; the other columns keep their
    values.  A document that is taken whole keeps its text as it is.  Every
    row is a document of its own, also where doc_id repeats or is null.
    """
    keyed = with_row_key(docs, "_row")
    sizes, _, taken = mix_sources(keyed, key="_row")
    parts = (taken.groupBy("_row", "turn")
             .agg(F.sum("n_words").alias("_words"), F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_parts"))
             .join(sizes.select("_row", F.col("size").alias("_size")), "_row").drop("turn"))
    pieces = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    chosen = F.flatten(F.transform("_parts", lambda p: F.slice(F.col("_split"), (p.first_word + 1).cast("int"), p.n_words.cast("int"))))
    cut = (keyed.join(parts, "_row").withColumn("_split", F.when(F.col("_words") < F.col("_size"), pieces))
           .withColumn("text", F.when(F.col("_words") < F.col("_size"), F.array_join(chosen, "")).otherwise(F.col("text"))))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document in ``folder`` the mix takes."""
    sizes, targets, taken = mix_sources(read_table(spark, folder, "documents"))
    by_document = taken.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (sizes.join(F.broadcast(targets) if targets.count() <= 10_000 else targets, sizes.source.eqNullSafe(targets.source))
            .join(by_document, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))

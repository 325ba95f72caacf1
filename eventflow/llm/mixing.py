"""Drawing a training mix: documents by target weights of domains, languages and sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventflow.llm.common import SPACES, WORD, saved
from eventflow.sources.tables import read_table

LEVELS = ["domain", "lang", "source"]
# Production targets. What is not named gets ``OTHER`` of its parent's share before scaling to 1.
DOMAIN_WEIGHTS = {"long": 0.4, "short": 0.6}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER = 0.05
LONG_TEXT = 8_000  # characters
SLICE_BITS = 12
BROADCAST_LEAVES = 100_000


def weight_of(name: str, weights: dict[str, float], other: float = OTHER) -> Column:
    """The weight of each name in a column, ``other`` for those not given."""
    return reduce(lambda rest, w: F.when(F.col(name) == w[0], w[1]).otherwise(rest), weights.items(), F.lit(other))


def document_domain() -> Column:
    """Long texts and short ones are domains of their own, so that a mix can promise long contexts."""
    return F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short")


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its ``count``-th word, white space as it is."""
    words = F.regexp_extract_all(text, F.lit(f"(?:{SPACES})?{WORD}"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count.cast("int")), "")


def share_out(nodes: DataFrame, parent: list[str], own: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its children by ``weight``, none above what is ``available``.

    What a child can't fill goes to its siblings by their weights. Put in order
    of how soon they are full, each child gives a level that it and those after
    it would reach if all before it were full; the highest one is right.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("available") / F.col("weight"), *own)
    full = F.coalesce(F.sum("available").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy(*parent))
    return (nodes.withColumn("level", (F.col("budget") - full) / open_weight)
            .select(*own, F.least(F.col("available").cast("double"), level * F.col("weight")).alias("budget")))


def budgets(leaves: DataFrame, total: float, epochs: int, weights: list[Column]) -> DataFrame:
    """Add ``budget`` to ``leaves (domain, lang, source, tokens)``, from the root of the tree down.

    Each leaf offers its tokens ``epochs`` times. A node never gets more than
    its leaves offer, so a shortage goes to siblings first and reaches an
    ancestor's siblings only once those are full. Names of weight 0 are left out.
    """
    nodes = leaves.withColumn("budget", F.lit(float(total)))
    for depth, weight in enumerate(weights, 1):
        own = LEVELS[:depth]
        level = (nodes.groupBy(*own).agg((F.sum("tokens") * epochs).alias("available"), F.first("budget").alias("budget"))
                 .withColumn("weight", weight.cast("double")).where("weight > 0"))
        nodes = nodes.drop("budget").join(share_out(level, own[:-1], own), own)
    return nodes


def mix(docs: DataFrame, weights: list[Column], domain: Column, total: float | None = None, epochs: int = 2,
        seed: int = 17) -> DataFrame:
    """The drawn mix: ``docs`` with ``epoch`` and ``n_tokens`` added, or replaced if they are there.

    Leaves of the tree are the combinations of ``domain``, ``lang`` and
    ``source``; a null counts as ``""``. ``weights`` gives for each of these
    levels a weight by name, scaled to 1 among siblings. ``total`` is the size
    of the mix in tokens, here words; by default as many as ``docs`` holds.

    In each epoch a leaf's documents come in an order drawn by ``seed``. The
    mix takes them from the first epoch on until the leaf's budget, rounded up
    to whole tokens, is reached, so a document occurs at most once per epoch.
    Of the document that would go beyond the budget the mix takes the first
    words: ``text`` and ``n_tokens`` are what is taken, other columns stay as
    they are. Texts without words are never taken.

    Sums over slices of each order show where a budget ends, so only the
    documents of that slice are sorted, however large the leaf.
    """
    leaf = F.struct(domain.alias("domain"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LEVELS[1:]])
    tokens = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = (docs.select(F.struct(*docs.columns).alias("doc"), leaf.alias("leaf"), tokens.alias("n_tokens"))
            .where("n_tokens > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
            .withColumn("place", F.xxhash64(F.lit(seed), "epoch", "doc.doc_id", "doc.text"))
            .withColumn("slice", F.shiftright("place", 64 - SLICE_BITS)))
    slices = saved(rows.groupBy("leaf", "epoch", "slice").agg(F.sum("n_tokens").alias("tokens")))
    leaves = slices.where("epoch = 1").groupBy("leaf").agg(F.sum("tokens").alias("tokens")).select("leaf.*", "tokens")
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = budgets(leaves, total, epochs, weights).select(F.struct(*LEVELS).alias("leaf"), F.ceil("budget").alias("budget"))
    so_far = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("epoch", "slice"))
    ends = saved(slices.join(given, "leaf").withColumn("room", F.col("budget") - so_far + F.col("tokens"))
                 .where("room > 0").groupBy("leaf")
                 .agg(F.max(F.struct("epoch", "slice", "room")).alias("end")))
    if ends.count() <= BROADCAST_LEAVES:
        ends = F.broadcast(ends)
    rows = rows.join(ends, "leaf").withColumn("at", F.struct("epoch", "slice"))
    end = F.struct("end.epoch", "end.slice")
    before = F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    last = (rows.where(F.col("at") == end).withColumn("room", F.col("end.room") - F.coalesce(before, F.lit(0))).where("room > 0")
            .withColumn("doc", F.when(F.col("room") >= F.col("n_tokens"), F.col("doc")).otherwise(
                F.col("doc").withField("text", first_words(F.col("doc.text"), F.col("room")))))
            .withColumn("n_tokens", F.least("n_tokens", "room")).drop("room"))
    drawn = rows.where(F.col("at") < end).unionByName(last)
    return drawn.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in ("epoch", "n_tokens")], "epoch", "n_tokens")


def production_mix(docs: DataFrame) -> DataFrame:
    """``docs`` by the production weights; sources of one language and domain weigh the same."""
    weights = [weight_of("domain", DOMAIN_WEIGHTS), weight_of("lang", LANGUAGE_WEIGHTS), F.lit(1.0)]
    return mix(docs, weights, document_domain())


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production mix of all documents, one row for each time that a document is taken."""
    docs = read_table(spark, tables_dir, "documents").withColumn("domain", document_domain())
    return production_mix(docs).select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")

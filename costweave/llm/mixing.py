"""Mix sources to target weights by temperature, and realise the weights as a budgeted stream of documents.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as found), scaled to add up to one. The
exponent is found by bisection. The stream goes through every source in blocks,
each pass in a new random order of blocks, until the source's budget is used up.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from costweave.session import stash

# Blocks that a source's documents are dealt into.
BLOCKS = 1024


def weights(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Token shares to the power of ``exponent``, normalised; sources without tokens weigh nothing."""
    total = sum(tokens.values())
    raw = {s: (n / total) ** exponent if n else 0.0 for s, n in tokens.items()}
    return {s: w / sum(raw.values()) for s, w in raw.items()} if total else dict.fromkeys(tokens, 0.0)


def entropy(shares: dict[str, float]) -> float:
    """Entropy of the shares in nats."""
    return -sum(w * log(w) for w in shares.values() if w)


def repetitions(tokens: dict[str, int], shares: dict[str, float]) -> dict[str, float]:
    """Passes through each source when the least repeated one is read exactly once."""
    rates = {s: shares[s] / n for s, n in tokens.items() if n}
    return {s: r / min(rates.values()) for s, r in rates.items()}


def find_exponent(tokens: dict[str, int], target_entropy: float | None = None, max_repetition: float | None = None) -> float:
    """The smallest exponent within the limits: entropy at most ``target_entropy``, no source read more than ``max_repetition`` times.

    Entropy and repetition both fall as the exponent rises, so bisection finds it. 1 always counts as within.
    """
    def within(exponent: float) -> bool:
        shares = weights(tokens, exponent)
        return ((target_entropy is None or entropy(shares) <= target_entropy)
                and (max_repetition is None or max(repetitions(tokens, shares).values(), default=1) <= max_repetition))
    if within(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def mix(documents: DataFrame, target_entropy: float | None = None, max_repetition: float | None = 2.0, tokens: Column | None = None,
        source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """``documents`` as a stream with the target weights: every row at least once, small sources repeated.

    Adds ``pass_no`` (0 for the first time a row is read) and ``position`` (0 to
    1; sorting by it reads all sources at their weights throughout), which
    replace columns of those names. The budget of a source is its weight's
    share of a total in which the least repeated source is read once; it is met
    to within one document. ``tokens`` counts a row's tokens (default: its
    words). A NULL source and an empty one are the same source; rows with a
    NULL text have no tokens and are read once per full pass. Rows that share
    source, id and text stay together. One row per source comes to the driver.
    """
    columns = [c for c in documents.columns if c not in ("pass_no", "position")]
    counted = F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")) if tokens is None else tokens
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    draw = F.xxhash64(F.col(id_col), F.xxhash64(text_col), F.lit(seed))
    keyed = {"_source": source, "_block": F.pmod(draw, F.lit(BLOCKS)), "_place": F.pmod(F.shiftright(draw, 12), F.lit(1 << 30)) / (1 << 30)}
    light = stash(documents.select(*[c.alias(n) for n, c in keyed.items()], F.coalesce(counted, F.lit(0)).cast("long").alias("n")),
                  "token_counts")
    sizes = {r[0]: r[1] for r in light.groupBy("_source").agg(F.sum("n")).collect()}
    shares = weights(sizes, find_exponent(sizes, target_entropy, max_repetition))
    passes = repetitions(sizes, shares)
    spark = documents.sparkSession
    budget = spark.createDataFrame([(s, n, passes.get(s, 1.0)) for s, n in sizes.items()], "_source string, _all long, _passes double")

    # Blocks in a new order per pass, with the tokens of the pass before each.
    blocks = light.groupBy("_source", "_block").agg(F.sum("n").alias("tokens")).join(F.broadcast(budget), "_source")
    blocks = blocks.withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_passes") - 1e-9).cast("int") - 1)))
    order = Window.partitionBy("_source", "pass_no").orderBy(F.xxhash64("_block", "pass_no", F.lit(seed)), "_block")
    blocks = blocks.withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
    left = (F.col("_passes") - F.col("pass_no")) * F.col("_all") - F.col("before")
    blocks = stash(blocks.withColumn("left", left).where("left > 0 or pass_no = 0"), "blocks")

    # The block in which a budget ends is read up to a cut.
    last = blocks.where("left < tokens and pass_no > 0").select("_source", "_block", "pass_no", "left")
    inside = Window.partitionBy("_source", "pass_no").orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (light.join(F.broadcast(last), ["_source", "_block"]).withColumn("sum", F.sum("n").over(inside))
            .where("sum <= left").groupBy("_source", "_block", "pass_no").agg(F.max("_place").alias("cut")))
    plan = (blocks.join(cuts, ["_source", "_block", "pass_no"], "left")
            .withColumn("cut", F.when((F.col("left") < F.col("tokens")) & (F.col("pass_no") > 0), F.coalesce("cut", F.lit(-1.0)))
                        .otherwise(1.0))
            .groupBy("_source", "_block").agg(F.collect_list(F.struct("pass_no", "before", "tokens", "cut", "_all", "_passes")).alias("_reads")))
    read = documents.select(*columns, *[c.alias(n) for n, c in keyed.items()]).join(F.broadcast(plan), ["_source", "_block"])
    read = read.withColumn("_read", F.explode("_reads")).where("_place <= _read.cut")
    done = F.col("_read.pass_no") * F.col("_read._all") + F.col("_read.before") + F.col("_place") * F.col("_read.tokens")
    position = F.coalesce(F.try_divide(done, F.col("_read._all") * F.col("_read._passes")), F.col("_place"))
    return read.select(*columns, F.col("_read.pass_no").alias("pass_no"), F.least(position, F.lit(1.0)).alias("position"))

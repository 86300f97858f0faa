"""SimHash fingerprints of texts, and a search for near ones.

The terms of a text are its pairs of neighbouring words, weighted by how often
they occur. Each term's 128-bit hash votes on every bit of the fingerprint: for
it where the hash has a one, against it where it has a zero. Texts that share
most of their terms get fingerprints that differ in few bits.

Votes are counted inside compiled aggregations. A 64-bit sum holds the votes on
four bits, sixteen bits of it each, so texts are counted in blocks that cannot
overflow them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import table

BITS = 128
#: Text per ordered bucket when documents are matched with the next one.
BUCKET_BYTES = 4_000_000
#: Terms counted together.
BLOCK = 32768
_LANES = sum(1 << 16 * part for part in range(4))


def fingerprints(texts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """The fingerprint of each ``text`` as the two numbers ``high`` and ``low``.

    ``key`` names columns that identify a text; rows that repeat a key vote
    together. Equal texts get equal fingerprints. A null text is empty; empty and
    blank texts have one empty term."""
    words = F.split(F.coalesce(text, F.lit("")), "[ \t-\r]+")
    pairs = F.arrays_zip(F.col("w").alias("a"), F.expr("slice(w, 2, size(w))").alias("b"))
    terms = texts.select(*key, F.monotonically_increasing_id().alias("_row"), words.alias("w"))
    terms = terms.select(*key, "_row", F.posexplode(pairs).alias("at", "t")).select(
        *key,
        "_row",
        F.expr(f"at div {BLOCK}").alias("_block"),
        F.xxhash64("t.a", "t.b").alias("h0"),
        F.xxhash64("t.b", F.lit(1), "t.a").alias("h1"),
    )
    sums = [F.sum(F.expr(f"shiftright({h}, {i}) & {_LANES}L")) for h in ("h0", "h1") for i in range(16)]
    blocks = terms.groupBy(*key, "_row", "_block").agg(F.struct(F.count("*").alias("n"), F.array(*sums).alias("sums")).alias("votes"))
    blocks = blocks.groupBy(*key).agg(F.collect_list("votes").alias("votes"))

    def number(first: int) -> Column:
        """64 bits from the sums that start at ``first``; a tie gives zero."""
        ayes = f"aggregate(votes, 0L, (n, v) -> n + (shiftrightunsigned(v.sums[{first} + bit % 16], 16 * int(bit div 16)) & 65535L))"
        total = "aggregate(votes, 0L, (n, v) -> n + v.n)"
        return F.expr(f"aggregate(sequence(0, 63), 0L, (done, bit) -> done | IF(2 * {ayes} > {total}, shiftleft(1L, bit), 0L))")

    return blocks.select(*key, number(0).alias("high"), number(16).alias("low"))


def _differ(a: str, b: str) -> Column:
    """Bits in which two fingerprints differ."""
    return F.expr(f"bit_count({a}.high ^ {b}.high) + bit_count({a}.low ^ {b}.low)")


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All fingerprints of ``prints`` within ``radius`` bits of one in ``queries``.

    Both have columns ``high`` and ``low``. The bits are cut into ``radius`` + 1
    blocks and more; two near fingerprints agree in a whole block, whichever it
    is, so each table puts another block in front and looks it up exactly.
    Returns the distinct pairs of different or equal fingerprints, as structs
    ``query`` and ``found``, with their ``distance``. Texts with equal
    fingerprints count once: join the result with the texts for the documents."""
    blocks = 4
    while blocks <= radius:
        blocks *= 2
    if blocks > 64:
        raise ValueError("radius must be below 64")
    width = BITS // blocks

    def tables(df: DataFrame, name: str) -> DataFrame:
        part = "shiftrightunsigned(IF({i} < {half}, high, low), {shift})"
        mask = -1 if width >= 64 else (1 << width) - 1
        cut = [
            f"({part.format(i=i, half=blocks // 2, shift=width * (i % (blocks // 2)))} & {mask}L)" for i in range(blocks)
        ]
        rows = df.where("high IS NOT NULL AND low IS NOT NULL").select("high", "low").distinct()
        return rows.select(F.struct("high", "low").alias(name), F.posexplode(F.expr(f"array({', '.join(cut)})")).alias("table", "block"))

    pairs = tables(queries, "query").join(tables(prints, "found"), ["table", "block"])
    return pairs.select("query", "found", _differ("query", "found").alias("distance")).where(f"distance <= {radius}").distinct()


def with_next(docs: DataFrame, id: str = "doc_id", text: str = "text") -> tuple[DataFrame, list[str]]:
    """Documents in ordered buckets, so that each meets the next one in
    descending order of ``id`` without sorting the table in one task.

    A bucket ends with a guest: the first document of the next bucket, or the
    very first one after the last. Returns the rows and the columns that identify
    a row; ``bucket`` is the first of them, and the rows are dealt by it."""
    docs = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = n_bytes // BUCKET_BYTES + 1
    shares = [i / n for i in range(1, n + 1)]
    ends = sorted(set(docs.agg(F.percentile_approx("id", shares, 10 * n + 1000)).first()[0] or []))
    # Looked up in two steps, as there can be many: a group of ends, then one of them.
    group = int(len(ends) ** 0.5) + 1
    heads, all_ends = (F.array(*map(F.lit, x)).cast("array<bigint>") for x in (ends[group - 1 :: group], ends))
    docs = docs.withColumn("_group", F.size(F.filter(heads, lambda e: e < F.col("id"))))
    within = F.filter(F.slice(all_ends, F.col("_group") * group + 1, F.lit(group)), lambda e: e < F.col("id"))
    docs = docs.withColumn("bucket", F.coalesce(F.col("_group") * group + F.size(within), F.lit(0)))
    is_end = F.coalesce(F.array_contains(F.slice(all_ends, F.col("bucket") + 1, F.lit(1)), F.col("id")), F.lit(False))
    guest = F.struct(((F.col("bucket") + 1) % max(1, len(ends))).alias("bucket"), F.lit(True).alias("guest"))
    home = F.struct(F.col("bucket"), F.lit(False).alias("guest"))
    placed = docs.select("id", "text", F.explode(F.when(is_end, F.array(home, guest)).otherwise(F.array(home))).alias("at"))
    return placed.select("at.*", "id", "text", F.sha2("text", 256).alias("code")), ["bucket", "guest", "id", "code"]


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint, and that of an edited text, in which
    the next document's beginning replaces the second half. Shows how likeness
    falls with the share of text in common."""
    docs, key = with_next(table(spark, root, "documents"))
    order = Window.partitionBy("bucket").orderBy("guest", F.desc_nulls_last("id"), "code")
    half = "cast(char_length(text) div 2 AS int)"
    edited = docs.withColumn("next", F.lead("text").over(order)).withColumn(
        "edited", F.expr(f"concat(left(text, char_length(text) - {half}), left(next, {half}))")
    )
    facts = [F.expr("bigint(char_length(text))").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")]
    both = edited.select(*key, *facts, F.explode(F.expr("array(named_struct('side', 0, 'text', text), named_struct('side', 1, 'text', edited))")).alias("x"))
    made = fingerprints(both.select(*key, "n_chars", "edited_sha256", "x.*"), [*key, "n_chars", "edited_sha256", "side"])
    one = [F.max(F.when(F.col("side") == i, F.struct("high", "low"))).alias(name) for i, name in enumerate(("own", "edit"))]
    rows = made.groupBy(*key, "n_chars", "edited_sha256").agg(*one).withColumn("next", F.lead("own").over(order))

    def text_of(name: str) -> Column:
        return F.lower(F.concat(*(F.lpad(F.hex(f"{name}.{x}"), 16, "0") for x in ("high", "low"))))

    return rows.where("NOT guest").select(
        F.col("id").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        text_of("own").alias("fingerprint"),
        text_of("edit").alias("edited_fingerprint"),
        (1 - _differ("own", "edit") / BITS).alias("near_edited"),
        (1 - _differ("own", "next") / BITS).alias("near_next"),
    )

"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.llm.steps import materialize
from acqlens.operators.membership import maybe_in

SHINGLE_WORDS = 5
#: The least Jaccard similarity, in tenths, since 0.8 has no exact binary form.
TENTHS = 8
#: Counters of the word frequency table; words share them by hash.
COUNTERS = 16_384
#: Bits of a token that hold its hash; the frequency class stands above them.
HASH_BITS = 58
#: 64-bit words of a set's parity bits.
PARITY_WORDS = 4
#: Lines with a token are looked through in groups of about this many.
GROUP_BITS = 20


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its place, its text and the hash of that."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where("trim(line) <> ''").withColumn("line_hash", F.xxhash64("line"))


def _place() -> Column:
    """What lines are ordered by: their document, then their position."""
    return F.struct("doc_id", "text_hash", "line_no")


def _words(line: Column) -> Column:
    """Lower-cased words between spaces.  Splitting at one plain character is much faster than at a pattern."""
    return F.array_remove(F.split(F.lower(line), " "), "")


def _once(value: Column) -> Column:
    """``value`` as a generated column, which later expressions read instead of computing it again for every element."""
    return F.explode_outer(F.array(value))


def _frequency_classes(lines: DataFrame) -> Column:
    """A fixed-size table of word frequencies: for each counter, half the binary logarithm of its words' count.

    It becomes a constant array of the plan: as a column it would be copied with every line.
    """
    counter = F.pmod(F.xxhash64("word"), F.lit(COUNTERS))
    counts = lines.select(F.explode(_words(F.col("line"))).alias("word")).groupBy(counter.alias("id")).count()
    classes = [0] * COUNTERS
    for row in counts.collect():  # COUNTERS rows at most
        classes[row["id"]] = (row["count"].bit_length() + 1) // 2
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<int>")


def _with_tokens(lines: DataFrame, classes: Column) -> DataFrame:
    """``lines`` with ``tokens`` in place of the text: the sorted set of hashed word shingles, rare ones first.

    A shingle is at most as frequent as its first word, so tokens are ordered
    by the frequency class of that word, then by hash.
    """
    others = [c for c in lines.columns if c != "line"]
    fill = F.array_repeat(F.lit(0).cast("long"), F.greatest(SHINGLE_WORDS - F.size("codes"), F.lit(0)))
    starts = F.sequence(F.lit(0), F.size("codes") - SHINGLE_WORDS)

    def token(i: Column) -> Column:
        words = [F.get("codes", i + k) for k in range(SHINGLE_WORDS)]
        frequency = F.get(classes, F.pmod(words[0], F.lit(COUNTERS)).cast("int"))
        return F.shiftleft(frequency.cast("long"), HASH_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(*words), 64 - HASH_BITS))

    return (
        lines.select(*others, _once(F.transform(_words(F.col("line")), lambda w: F.xxhash64(w))).alias("codes"))
        .select(*others, _once(F.concat("codes", fill)).alias("codes"))
        .select(*others, _once(F.transform(starts, token)).alias("tokens"))
        .select(*others, _once(F.sort_array(F.array_distinct("tokens"))).alias("tokens"))
    )


def _may_match(a: str, b: str) -> Column:
    """Length and positional filter: whether two sets that share this token can still be similar enough.

    Both sets are sorted, so tokens behind the shared one are all that can be
    common besides those before it.
    """
    common = f"least({a}.pos, {b}.pos) + least({a}.size - {a}.pos, {b}.size - {b}.pos)"
    return F.expr(
        f"10 * {a}.size >= {TENTHS} * {b}.size AND 10 * {b}.size >= {TENTHS} * {a}.size"
        f" AND {10 + TENTHS} * ({common}) >= {TENTHS} * ({a}.size + {b}.size)"
    )


def _parity(word: int) -> Column:
    """One word of the parity bits of a token set: each token flips one bit."""
    own = F.filter("tokens", lambda t: F.pmod(t, F.lit(PARITY_WORDS)) == word)
    one = F.lit(1).cast("long")
    place = lambda t: F.shiftright(t, 2).bitwiseAND(F.lit(63)).cast("int")
    return F.aggregate(own, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(F.call_function("shiftleft", one, place(t))))


def _shared_tokens(texts: DataFrame, classes: Column) -> DataFrame:
    """The rarest fifth of each text's tokens, as far as another text has them there too.

    Two sets with the similarity share a token among their rarest fifth.  Most
    tokens have one holder only and end here, so rows hold nothing but hashes
    and places; what else is to be known of a text is added to those that stay.
    """
    size = F.size("tokens")
    prefix = F.slice("tokens", F.lit(1), size - F.ceil(size * TENTHS / 10).cast("int") + 1)
    tokens = _with_tokens(texts.select("line_hash", "line"), classes).select("line_hash", size.alias("size"), F.posexplode(prefix).alias("pos", "token"))
    return tokens.withColumn("holders", F.count("*").over(Window.partitionBy("token"))).where("holders > 1").drop("holders")


def _few_own(a: str, b: str) -> Column:
    """Whether two sets can be similar enough by their parity bits, which differ in no more places than the sets have tokens of their own."""
    differing = " + ".join(f"bit_count({a}.parity{k} ^ {b}.parity{k})" for k in range(PARITY_WORDS))
    return F.expr(f"{10 + TENTHS} * ({differing}) <= {10 - TENTHS} * ({a}.size + {b}.size)")


def _with_head(holders: DataFrame) -> DataFrame:
    """``holders`` with ``head``, the first holder of the same token.

    Tokens that begin with a very frequent word are looked through in several
    groups, each with a first holder of its own, so none grows without bound.
    """
    extra_bits = F.greatest(2 * F.shiftrightunsigned("token", HASH_BITS).cast("int") - GROUP_BITS, F.lit(0))
    group = F.pmod("line_hash", F.call_function("shiftleft", F.lit(1).cast("long"), extra_bits))
    by_age = Window.partitionBy("token", group).orderBy("doc_id", "line_hash").rowsBetween(Window.unboundedPreceding, 0)
    head = F.struct("line_hash", "size", "pos", *[f"parity{k}" for k in range(PARITY_WORDS)])
    return holders.withColumn("head", F.first(head).over(by_age))


def _later_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Hashes ``a`` of those ``pairs (a, b)`` where ``b`` comes first and the token sets are similar enough."""
    pairs = materialize(pairs.distinct())
    paired = sets.where(maybe_in(pairs.select(F.explode(F.array("a", "b")).alias("line_hash")), "line_hash"))
    left = paired.select(F.col("line_hash").alias("a"), F.col("tokens").alias("left"), F.col("first").alias("left_first"))
    right = paired.select(F.col("line_hash").alias("b"), F.col("tokens").alias("right"), F.col("first").alias("right_first"))
    both = pairs.join(left, "a").join(right, "b").where("right_first < left_first")
    common = both.select("a", (F.size("left") + F.size("right")).alias("sizes"), _once(F.size(F.array_intersect("left", "right"))).alias("common"))
    return common.where(f"{10 + TENTHS} * common >= {TENTHS} * sizes").select(F.col("a").alias("line_hash")).distinct()


def _different(lines: DataFrame, repeated: Column) -> DataFrame:
    """``(line_hash, line, first)``: each line text once, with its first place.  Only texts that may be ``repeated`` are brought together."""
    once = lines.where(~repeated).select("line_hash", "line", _place().alias("first"))
    firsts = lines.where(repeated).groupBy("line_hash").agg(F.min(F.struct(_place().alias("first"), "line")).alias("one"))
    return once.unionByName(firsts.select("line_hash", "one.line", "one.first"))


def lines_like_earlier(lines: DataFrame, repeated: Column) -> DataFrame:
    """``line_hash`` of every line text that is similar to another one with an earlier first place.

    ``repeated`` is true for all lines whose text occurs again.  Each text is
    compared with the first holder of each of its rare tokens, which settles
    most members of a large group at a cost that grows with its size only.
    Texts still open are then joined with all earlier holders.
    """
    classes = _frequency_classes(lines)
    shared = materialize(_shared_tokens(_different(lines, repeated), classes))
    wanted = maybe_in(shared, "line_hash")
    sets = materialize(
        _with_tokens(_different(lines.where(wanted), repeated), classes).select("*", *[_parity(k).alias(f"parity{k}") for k in range(PARITY_WORDS)])
    )
    holders = materialize(shared.join(sets.withColumn("doc_id", F.col("first.doc_id")).drop("tokens", "first"), "line_hash"))
    with_head = _with_head(holders).alias("s").where("head.line_hash <> line_hash").where(_may_match("s", "head") & _few_own("s", "head"))
    settled = materialize(_later_of(with_head.select(F.col("line_hash").alias("a"), F.col("head.line_hash").alias("b")), sets))
    a, b = holders.join(settled, "line_hash", "left_anti").alias("a"), holders.alias("b")
    earlier = F.expr("a.token = b.token AND a.line_hash <> b.line_hash AND coalesce(b.doc_id <= a.doc_id, true)")
    rest = a.join(b, earlier & _may_match("a", "b") & _few_own("a", "b")).select(F.col("a.line_hash").alias("a"), F.col("b.line_hash").alias("b"))
    return settled.unionByName(_later_of(rest, sets))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, line_nos)``: the lines of each document that match an earlier line.

    Lines are ordered by document, then position.  Two lines match if their
    sets of lower-cased five-word shingles have a Jaccard similarity of 0.8 or
    more; a shorter line is one shingle.  Words are what stands between spaces.
    """
    lines = _lines(docs)
    again = materialize(lines.groupBy("line_hash").count().where("count > 1").select("line_hash"))
    repeated = maybe_in(again, "line_hash")
    similar = lines_like_earlier(lines, repeated).withColumn("similar", F.lit(True))
    # all places of a similar text go, and all but the first of any other
    firsts = lines.where(repeated).groupBy("line_hash").agg(F.min(_place()).alias("first"), F.count("*").alias("n")).where("n > 1")
    bounds = materialize(firsts.select("line_hash", "first").join(similar, "line_hash", "full"))
    later = lines.where(maybe_in(bounds, "line_hash")).select("line_hash", _place().alias("place")).join(bounds, "line_hash")
    gone = later.where("similar OR place > first").select("place.*").distinct()
    return gone.groupBy("doc_id", "text_hash").agg(F.collect_list("line_no").alias("line_nos"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that match an earlier one; all rows and all other columns stay.

    Blank lines stay.  A text whose lines all go becomes empty, and a
    null text stays null.  Rows that repeat both ``doc_id`` and text are
    treated alike.  A column ``n_chars``, if there is one, follows the text.
    """
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key")
    gone = materialize(repeated_lines(docs).select(id_key, "text_hash", "line_nos"))
    rows = docs.select(F.struct("*").alias("row"), id_key, F.xxhash64("text").alias("text_hash"))
    touched = maybe_in(gone, "text_hash")
    changed = rows.where(touched).join(gone, ["id_key", "text_hash"], "left").select(
        "row", "line_nos", _once(F.split("row.text", "\n")).alias("lines")
    )
    # one pass over the numbers of all lines, however many of them go
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "line_nos")
    kept = F.when(F.col("line_nos").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    # texts that lose nothing stay out of the shuffle
    rows = changed.select("row", kept.alias("kept")).unionByName(rows.where(~touched).select("row", F.col("row.text").alias("kept")))
    text = F.col("kept")
    columns = {name: F.col("row").getField(name).alias(name) for name in docs.columns}
    columns["text"] = text.alias("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return rows.select(*columns.values())
